"""DataFrame-to-DataFrame operators.  None reads or writes storage; plans compose them."""

"""Column expressions shared by the operators: presets, orderings, paths and literals."""

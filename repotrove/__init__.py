"""repotrove: curate large catalogs of source-code repositories with Spark.

The catalog is three Parquet tables under one location (``projects``,
``repositories`` and ``query_results``, the staging area).  Jobs search a
repository index, stage the hits, merge them into named projects, reconcile the
projects with newer searches, drop orphaned repositories and plan which
checkouts to clone, pull or retry.  Every step is a DataFrame plan that Spark
partitions, shuffles and optimises; nothing is collected to the driver.
"""

__version__ = "0.1.0"

"""Ready-made jobs over a folder of tables.

Each job is a function of ``(spark, tables_dir)``.  ``tables_dir`` holds the catalog
tables (``projects``, ``repositories``, ``query_results``) and the tables they are fed
from (``repo_metadata``, ``search_runs``, ``hits``, ``path_listing``,
``fetch_attempts``), each as ``<name>.parquet``.  Jobs that change the catalog run on a
copy-on-write branch of it in the shared work folder, so the tables they were given are
never modified; the returned DataFrame reads what the job wrote.

Some jobs have a reference SQL statement beside them in ``sql/``.  It states the
same result over the same tables, which is how the tests check them.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

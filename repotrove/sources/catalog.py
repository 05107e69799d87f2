"""The catalog store: three Parquet tables under one location.

A location is any folder a Hadoop file system can reach.  Each table is the folder
``<location>/<table>.parquet``, so a folder of exported tables is itself a catalog.

Parquet has no row-level update, so every change computes a table's next contents and
replaces it whole.  The new contents are written once, to ``<table>.next`` beside the
table; only when they are complete do the folders change places, by renaming.  A process
that dies at any point leaves either all old rows or all new ones, and the next handle
on the catalog finishes or undoes a half-done change.  The contents before the change stay
as ``<table>.previous`` until the next one, unless this handle had written them itself.
One writer per catalog is assumed, and a file system whose renames are atomic.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from repotrove.functions.columns import conform
from repotrove.schemas import CATALOG_TABLES
from repotrove.session import new_work_location
from repotrove.sources.files import delete, move, path_exists, same_path
from repotrove.sources.tables import read_table, table_path


class CatalogMissing(RuntimeError):
    """Raised before any work when a location does not hold all three catalog tables."""


class NameTaken(RuntimeError):
    """Raised when a table's SQL name already stands for another location."""


class Catalog:
    """Handle on the catalog at ``location``.

    ``base`` makes a copy-on-write branch: a table the branch has not written yet is
    read from ``base`` (never written there), so a job can run against a catalog
    without copying it and without touching it.
    """

    def __init__(self, spark: SparkSession, location: str, base: "Catalog | None" = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.base = base
        # tables known to exist here; with one writer per catalog a table never disappears
        self._present: set[str] = set()
        # tables whose current contents this handle wrote, and may therefore delete
        self._written: set[str] = set()

    @classmethod
    def branch(cls, spark: SparkSession, base_location: str, label: str = "catalog") -> "Catalog":
        """A fresh copy-on-write branch of the catalog at ``base_location`` in the shared work folder."""
        return cls(spark, new_work_location(spark, label), base=cls(spark, base_location))

    def path(self, name: str) -> str:
        return table_path(self.location, name)

    @property
    def database(self) -> str:
        """A name for the SQL database of this catalog; each location has its own."""
        return f"catalog_{zlib.crc32(self.location.encode()):08x}"

    def _aside(self, name: str, role: str) -> str:
        return f"{self.location}/{name}.{role}"

    def _owns(self, name: str) -> bool:
        if name not in self._present:
            self._recover(name)
            if path_exists(self.spark, self.path(name)):
                self._present.add(name)
        return name in self._present

    def _recover(self, name: str) -> None:
        """Finish or undo a change that was interrupted while its folders changed places."""
        if path_exists(self.spark, self.path(name)):
            return
        if path_exists(self.spark, f"{self._aside(name, 'next')}/_SUCCESS"):
            move(self.spark, self._aside(name, "next"), self.path(name))
        elif path_exists(self.spark, self._aside(name, "previous")):
            move(self.spark, self._aside(name, "previous"), self.path(name))

    def has_table(self, name: str) -> bool:
        return self._owns(name) or (self.base is not None and self.base.has_table(name))

    def presence(self) -> dict[str, bool]:
        """Whether each of the three tables exists, empty or not."""
        return {name: self.has_table(name) for name in CATALOG_TABLES}

    def exists(self) -> bool:
        """A catalog exists only when all three tables do."""
        return all(self.presence().values())

    def require(self) -> "Catalog":
        """Fail, before anything is written, unless the catalog is complete."""
        missing = [name for name, present in self.presence().items() if not present]
        if missing:
            raise CatalogMissing(
                f"no catalog at {self.location}: missing {', '.join(missing)}; run init_catalog first"
            )
        return self

    def read(self, name: str) -> DataFrame:
        """A fresh scan of the table's current contents."""
        if self.base is not None and not self._owns(name):
            return self.base.read(name)
        return read_table(self.spark, self.location, name, CATALOG_TABLES[name])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return a scan of what was written."""
        table, following, previous = self.path(name), self._aside(name, "next"), self._aside(name, "previous")
        replaces = self._owns(name)
        if replaces and path_exists(self.spark, previous):
            if path_exists(self.spark, following):  # left by an interrupted write
                move(self.spark, following, self._aside(name, f"abandoned-{uuid.uuid4().hex}"))
            move(self.spark, previous, following)  # the oldest contents make room for the newest
        conform(df, CATALOG_TABLES[name]).write.mode("overwrite").parquet(following)
        if replaces:
            move(self.spark, table, previous)
        move(self.spark, following, table)
        if name in self._written:
            delete(self.spark, previous)
        self._present.add(name)
        self._written.add(name)
        return self.read(name)

    def create_missing(self) -> list[str]:
        """Create each missing table empty, with its declared schema; existing ones are left alone."""
        created = []
        for name, schema in CATALOG_TABLES.items():
            if not self.has_table(name):
                self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self.path(name))
                self._present.add(name)
                self._written.add(name)
                created.append(name)
        return created

    def register(self, database: str) -> None:
        """Register the three tables in ``database`` so SQL can name them; rows stay where they are.

        Session catalogs may not outlive the session, so a new session calls this (or
        ``init_catalog``) again to attach the same tables, rows intact.  A name that already
        stands for another table is left alone and fails the call.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, schema in CATALOG_TABLES.items():
            location = self.path(name) if self._owns(name) or self.base is None else self.base.path(name)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            escaped = location.replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet LOCATION '{escaped}'")
            found = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").where("col_name = 'Location'").first()
            if found is None or not same_path(self.spark, found["data_type"], location):
                raise NameTaken(f"{database}.{name} is another table: {found and found['data_type']}")
            self.spark.catalog.refreshTable(f"`{database}`.`{name}`")

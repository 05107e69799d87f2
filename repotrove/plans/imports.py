"""Bringing other catalogs into this one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrove.functions.columns import conform
from repotrove.plans.catalog import catalog_state
from repotrove.schemas import MEMBERSHIP_KEY, PROJECTS, REPO_KEY, REPOSITORIES
from repotrove.sources.catalog import Catalog


def import_catalogs(catalog: Catalog, projects: DataFrame, repositories: DataFrame, quarantine: str) -> DataFrame:
    """Add the rows of other catalogs, whose values are all text, and return both tables as one frame.

    Each membership is kept once.  Of several copies of a repository, the one pulled last wins; NULL is
    earliest, and among equal times the greatest values win.  So catalogs may come in any order, together
    or one by one, and repeatedly.  Rows with a NULL key part, or with a time or number that cannot be read,
    go to ``quarantine`` as they came.
    """
    catalog.require()

    def usable(rows: DataFrame, keys: list[str]):
        read = {f.name: f.dataType for f in REPOSITORIES if f.dataType.simpleString() != "string" and f.name in rows.columns}
        bad = [F.col(k).isNull() for k in keys] + [F.col(n).isNotNull() & F.col(n).try_cast(t).isNull() for n, t in read.items()]
        return ~F.array_contains(F.array(*bad), True), {n: F.col(n).try_cast(t) for n, t in read.items()}

    for name, rows, keys in (("projects", projects, MEMBERSHIP_KEY), ("repositories", repositories, REPO_KEY)):
        rows.where(~usable(rows, keys)[0]).write.mode("errorifexists").parquet(f"{quarantine}/{name}.parquet")
    known, _ = usable(projects, MEMBERSHIP_KEY)
    members = catalog.read("projects").unionByName(conform(projects.where(known), PROJECTS)).distinct()
    known, typed = usable(repositories, REPO_KEY)
    copies = catalog.read("repositories").unionByName(conform(repositories.where(known).withColumns(typed), REPOSITORIES))
    values = [f.name for f in REPOSITORIES if f.name not in REPO_KEY]
    latest = copies.groupBy(*REPO_KEY).agg(F.max(F.struct(*values)).alias("_latest")).select(*REPO_KEY, "_latest.*")
    return catalog_state(catalog.write("projects", members), catalog.write("repositories", latest))

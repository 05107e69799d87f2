"""The files of the downloaded repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrove.operators.audit import _checkouts, _depths, _prefix
from repotrove.operators.index import latest_of_key
from repotrove.schemas import REPO_KEY


def source_files(path_listing: DataFrame, repositories: DataFrame, repo_metadata: DataFrame) -> DataFrame:
    """(key, file_path, size_bytes, spdx_id) of each file in a tracked repository's checkout.

    A file belongs to the innermost checkout around it, and is left out if no repository has that path;
    two repositories with one path both list it.  What git keeps in ``.git`` is no source file.

    The checkout is looked up once for each folder, not for each file: a folder is cut to the depths
    that checkouts have, and the deepest match counts.
    """
    checkouts = _checkouts(path_listing)
    files = path_listing.where("kind = 'file'").select("path", "size_bytes", F.expr("left(path, length(path) - length(substring_index(path, '/', -1)) - 1)").alias("_folder"))
    parts = F.split("_folder", "/", -1)
    owned = (
        files.select("_folder").distinct()
        .withColumn("_depth", F.explode(_depths(checkouts, "checkout"))).where(F.col("_depth") <= F.size(parts))
        .withColumn("checkout", _prefix(parts, F.col("_depth"))).join(checkouts, "checkout")
        .groupBy("_folder").agg(F.max_by("checkout", "_depth").alias("repository_path"))
    )
    licences = latest_of_key(repo_metadata, F.col("license.spdx_id").alias("spdx_id"))
    tracked = repositories.select(*REPO_KEY, "repository_path").join(licences, REPO_KEY, "left")
    file_path = F.expr("substring(path, length(repository_path) + 2)")
    return (
        files.join(owned.join(tracked, "repository_path"), "_folder").withColumn("file_path", file_path)
        .where(~F.array_contains(F.split("file_path", "/", -1), ".git"))
        .select(*REPO_KEY, "file_path", "size_bytes", "spdx_id")
    )

"""Loading raw tables: validate, quarantine what cannot be used, and write clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrove.operators.fetch import OUTCOMES
from repotrove.operators.search import unusable_hits
from repotrove.schemas import FETCH_ATTEMPTS, HITS, INDEX_SNAPSHOTS, REPO_METADATA, SNAPSHOT_INDEX
from repotrove.sources.files import path_exists
from repotrove.sources.tables import read_checked
from repotrove.streaming.source import KeyedState


def _blank(name: str):
    return F.col(name).isNull() | (F.col(name) == "")


def ingest_repo_metadata(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load index snapshot files, quarantine rows without a usable key, collapse exact copies.

    Files must carry the declared columns and types, or the job fails.  A row without an
    owner or name (NULL or empty) goes to ``quarantine``.  Rows equal in every column
    collapse to one; rows differing in any column, such as a later observation, all stay.
    """
    raw = read_checked(spark, source, REPO_METADATA)
    unusable = _blank("owner_login") | _blank("name")
    raw.where(unusable).write.mode("overwrite").parquet(quarantine)
    raw.where(~unusable).distinct().write.mode("overwrite").parquet(target)
    return spark.read.schema(REPO_METADATA).parquet(target)


def load_index_snapshots(spark: SparkSession, source: str, index: str, quarantine: str) -> DataFrame:
    """Merge raw snapshots into the index at ``index`` and return it: one row per repo_id.

    A repository shows its newest snapshot's values, the first and last snapshot that had it,
    and whether it is ``gone`` from the newest of all snapshots.  Rows without an owner or name
    (NULL or empty) go to ``quarantine`` and count only as proof that their snapshot was taken.
    Each part of this is a minimum, a maximum or a set, so snapshots may come in any order,
    together or one by one, and repeatedly.  Index and quarantine are written as versions; a load
    that dies midway is run again.
    """
    raw = read_checked(spark, source, INDEX_SNAPSHOTS)
    unusable = _blank("owner_login") | _blank("name")
    rejected = KeyedState(quarantine, INDEX_SNAPSHOTS, DataFrame.distinct)
    rejected.fold(raw.where(unusable), rejected.next_id(spark))

    def newest(rows: DataFrame) -> DataFrame:
        taken = rows.select("last_seen_at").union(rejected.read(spark).select("snapshot_at"))
        return (
            rows.groupBy("repo_id")
            .agg(
                F.max_by(F.struct(*REPO_METADATA.fieldNames()[1:]), "last_seen_at").alias("latest"),
                F.min("first_seen_at").alias("first_seen_at"),
                F.max("last_seen_at").alias("last_seen_at"),
            )
            .select("repo_id", "latest.*", "first_seen_at", "last_seen_at")
            .withColumn("gone", F.col("last_seen_at") < taken.agg(F.max("last_seen_at")).scalar())
        )

    seen = {"first_seen_at": F.col("snapshot_at"), "last_seen_at": F.col("snapshot_at"), "gone": F.lit(False)}
    merged = KeyedState(index, SNAPSHOT_INDEX, newest)
    merged.fold(raw.where(~unusable).withColumns(seen), merged.next_id(spark))
    return merged.read(spark)


def ingest_hits(spark: SparkSession, hits_source: str, search_runs: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Keep the hits that can be staged: an owner, a name and a recorded run.

    The rest go to ``quarantine`` with the same columns.  Repeated repositories within a
    run stay; staging collapses them.  One row per (run_id, hit_rank).
    """
    hits = read_checked(spark, hits_source, HITS)
    unusable_hits(hits, search_runs).write.mode("overwrite").parquet(quarantine)
    valid = (
        hits.where(F.col("owner_login").isNotNull() & F.col("name").isNotNull())
        .join(search_runs.select("run_id").distinct(), "run_id", "left_semi")
        .dropDuplicates(["run_id", "hit_rank"])
    )
    valid.select(*HITS.fieldNames()).write.mode("overwrite").parquet(target)
    return spark.read.schema(HITS).parquet(target)


def has_known_outcome() -> Column:
    return F.coalesce(F.col("outcome").isin(OUTCOMES), F.lit(False))


def append_attempts(spark: SparkSession, attempts: DataFrame, clean_log: str, quarantine: str) -> None:
    """Append attempts to the clean log, each attempt_id once across every load.

    Copies of an attempt share its attempt_id.  Attempts already in the log are skipped
    (an anti join against it), so loading the same rows again, fully or partly after a
    stop, adds nothing.  A failed load commits no files.  Rows with a NULL or unknown
    outcome are appended to ``quarantine`` the same way.
    """
    for path, rows in ((clean_log, attempts.where(has_known_outcome())), (quarantine, attempts.where(~has_known_outcome()))):
        fresh = rows.select(*FETCH_ATTEMPTS.fieldNames()).dropDuplicates(["attempt_id"])
        if path_exists(spark, path):
            logged = spark.read.schema(FETCH_ATTEMPTS).parquet(path).select("attempt_id")
            fresh = fresh.join(logged, "attempt_id", "left_anti")
        fresh.write.mode("append").parquet(path)


def ingest_fetch_attempts(spark: SparkSession, source: str, clean_log: str, quarantine: str) -> DataFrame:
    """Load the fetcher's attempt log into the clean log (idempotent) and return the log."""
    append_attempts(spark, read_checked(spark, source, FETCH_ATTEMPTS), clean_log, quarantine)
    return spark.read.schema(FETCH_ATTEMPTS).parquet(clean_log)

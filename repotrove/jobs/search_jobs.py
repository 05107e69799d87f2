"""Jobs that search the repository index and stage search runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrove.functions.presets import PRESETS
from repotrove.operators import history, index, sample, saved_search, suggest
from repotrove.operators.fetch import download_worklist
from repotrove.plans import catalog as plans
from repotrove.session import new_work_location
from repotrove.sources.catalog import Catalog
from repotrove.sources.tables import read_table

# Every staging job stamps its rows with this run time, so reruns give the same rows.
RUN_TS = "2027-01-01 00:00:00"
# A project whose label and search text hold quotes, a space and an accent.
LITERAL_PROJECT = "l'équipe \"data viz\""
LITERAL_CONDITION = "language = 'R' OR language = 'Jupyter Notebook'"


def _stage(spark: SparkSession, tables_dir: str, project: str, condition: str | None = None, head: int = 5000) -> DataFrame:
    catalog = Catalog.branch(spark, tables_dir, "stage-search")
    return plans.stage_search(catalog, read_table(spark, tables_dir, "repo_metadata"), RUN_TS, project, condition, head)


def stage_search_python(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging with the top 5000 hits of the 'python' preset."""
    return _stage(spark, tables_dir, "python")


def stage_search_jupyter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging with the top 5000 hits of the 'jupyter' preset."""
    return _stage(spark, tables_dir, "jupyter")


def stage_search_java(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging with the top 5000 hits of the 'java' preset."""
    return _stage(spark, tables_dir, "java")


def stage_search_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging with the top 1000 hits of a user condition for project 'rust'."""
    return _stage(spark, tables_dir, "rust", "language = 'Rust' AND stars >= 10", head=1000)


def stage_search_project_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging with the hits of a project whose label holds quotes and spaces."""
    return _stage(spark, tables_dir, LITERAL_PROJECT, LITERAL_CONDITION)


def search_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many index rows a user's own search matches before only the top hits are kept."""
    return index.search_total(read_table(spark, tables_dir, "repo_metadata"), LITERAL_PROJECT, LITERAL_CONDITION)


def stage_search_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging with the latest recorded search run, quarantining unusable hits."""
    catalog = Catalog.branch(spark, tables_dir, "stage-run")
    return plans.stage_latest_run(
        catalog,
        read_table(spark, tables_dir, "hits"),
        read_table(spark, tables_dir, "search_runs"),
        quarantine=f"{catalog.location}/hits_quarantine.parquet",
    )


def stage_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of every recorded run, side by side."""
    return plans.stage_all_runs(read_table(spark, tables_dir, "hits"), read_table(spark, tables_dir, "search_runs"))


def search_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every index row the 'python' preset matches, repeats included."""
    return index.search_matches(read_table(spark, tables_dir, "repo_metadata"), PRESETS["python"])


def search_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching rows and distinct repositories of each preset."""
    return index.match_counts(read_table(spark, tables_dir, "repo_metadata"))


def top_repositories_per_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-starred matches of each preset."""
    return index.top_per_preset(read_table(spark, tables_dir, "repo_metadata"), 100)


def current_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation of each repository in the index."""
    return index.current_index(read_table(spark, tables_dir, "repo_metadata"))


def top_python_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On a new, empty catalog: stage the ten most-starred Python repositories, add them
    under ./scratch and list where each is checked out."""
    catalog = Catalog(spark, new_work_location(spark, "walkthrough"))
    plans.init_catalog(catalog)
    plans.stage_search(catalog, read_table(spark, tables_dir, "repo_metadata"), RUN_TS, "python", head=10)
    plans.add_staged(catalog, basepath="./scratch")
    return download_worklist(catalog.read("projects"), catalog.read("repositories"), "python")


def index_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories the index saw under more than one name, with the current name and the
    names the catalog tracks."""
    return index.renamed_repositories(
        read_table(spark, tables_dir, "repo_metadata"), Catalog(spark, tables_dir).require().read("repositories")
    )


def membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each repository entered and left each project, from all recorded searches."""
    return history.membership_history(read_table(spark, tables_dir, "search_runs"), read_table(spark, tables_dir, "hits"))


def draw_study_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random sample of 400 repositories with the index's mix of languages."""
    return sample.study_sample(read_table(spark, tables_dir, "repo_metadata"), size=400, seed=7)


def run_saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every recorded search text again on the current index; runs that cannot be read go to a report."""
    runs = read_table(spark, tables_dir, "search_runs")
    saved_search.unreadable_searches(runs).write.parquet(f"{new_work_location(spark, 'saved-searches')}/unreadable.parquet")
    return saved_search.run_saved_searches(runs, read_table(spark, tables_dir, "repo_metadata"))


def suggest_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each project, the 100 repositories it lacks that resemble its members most."""
    projects = Catalog(spark, tables_dir).require().read("projects")
    return suggest.suggest_members(projects, read_table(spark, tables_dir, "repo_metadata"))

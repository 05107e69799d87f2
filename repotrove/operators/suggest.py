"""Suggestions of repositories that a project lacks but that resemble its members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrove.operators.index import current_index
from repotrove.session import materialise

MEMBER = ["project", "owner_login", "name"]
# What an unusual language still counts, and what topics count at most: less than the difference
# between a language that 95 % of the members share and any other.
RARE, TOPICS = 0.01, 2.0


def suggest_members(projects: DataFrame, repo_metadata: DataFrame, top: int = 100) -> DataFrame:
    """(project, position, repo_id, owner_login, name): the ``top`` repositories that fit each project best.

    A repository fits by the share of members that have its language, ignoring case, and by its topics, as
    far as they are more usual among the members than in the index; stars decide between equals.  Only
    repositories that share a language or such a topic are compared with a project.  If these are fewer
    than ``top``, the most-starred others follow.  Members and archived repositories are never suggested,
    and a project without a member in the index gets no suggestions.
    """
    read = ["repo_id", "owner_login", "name", "stars", "archived", "language", "topics", "crawled_at"]
    index = materialise(current_index(repo_metadata.select(read)).select(
        "repo_id", "owner_login", "name", "stars", "archived", F.coalesce(F.lower("language"), F.lit("")).alias("language"),
        F.array_distinct(F.transform(F.coalesce("topics", F.array().cast("array<string>")), lambda t: F.lower(t))).alias("topics")), "index")
    held = projects.select("project", F.col("repository_owner").alias("owner_login"), F.col("repository_name").alias("name")).distinct()
    members = held.join(index, ["owner_login", "name"])
    sizes = members.groupBy("project").agg(F.count("*").alias("_members"))
    languages = members.groupBy("project", "language").agg(F.count("*").alias("_n")).join(sizes, "project").select(
        "project", "language", F.ln(F.col("_n") / F.col("_members") + RARE).alias("fit"))
    usual = index.select(F.explode("topics").alias("topic")).groupBy("topic").agg(F.count("*").alias("_all"))
    topics = (
        members.select("project", F.explode("topics").alias("topic")).groupBy("project", "topic").agg(F.count("*").alias("_n"))
        .join(sizes, "project").join(usual, "topic")
        .withColumn("_more", F.col("_n") / F.col("_members") - F.col("_all") / index.agg(F.count("*")).scalar())
        .where("_more > 0").select("project", "topic", F.ln(1 - 0.99 * F.col("_more")).alias("_miss"))
    )
    language_trait = lambda value: F.concat(F.lit("language:"), value)
    topic_trait = lambda value: F.concat(F.lit("topic:"), value)
    traits = languages.select("project", language_trait(F.col("language")).alias("trait"), "fit", F.lit(0.0).alias("_miss")).unionByName(
        topics.select("project", topic_trait(F.col("topic")).alias("trait"), F.lit(None).cast("double").alias("fit"), "_miss"))
    free = index.where("not archived")
    holders = held.groupBy("owner_login", "name").agg(F.collect_set("project").alias("_holders"))
    # all pairs of a repository are made and rated where it is, so only each task's best of a project are moved
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = free.join(holders, ["owner_login", "name"], "left").select("repo_id", "stars", "_holders", "language", "topics").repartition(parts, "repo_id")
    own = own.select("repo_id", "stars", "_holders", F.explode(F.concat(F.array(language_trait(F.col("language"))), F.transform("topics", topic_trait))).alias("trait"))
    pairs = own.join(F.broadcast(traits), "trait").where(~F.coalesce(F.array_contains("_holders", F.col("project")), F.lit(False)))
    alike = pairs.groupBy("repo_id", "project").agg(
        F.max("stars").alias("stars"), (F.coalesce(F.max("fit"), F.ln(F.lit(RARE))) + TOPICS * (1 - F.exp(F.sum("_miss")))).alias("fit"))
    named = free.select("repo_id", "owner_login", "name", "stars")
    best = Window.partitionBy("project").orderBy(F.desc_nulls_last("fit"), F.desc("stars"), "repo_id")
    ranked = lambda rows: rows.join(held, MEMBER, "left_anti").withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    chosen = alike.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top).drop("position", "stars")
    suggested = materialise(chosen.join(named, "repo_id"), "suggested")
    # so many of the most-starred repositories are sure to hold enough that are neither members nor suggested
    found = suggested.groupBy("project").agg(F.count("*").alias("_found"))
    short = sizes.join(held.groupBy("project").agg(F.count("*").alias("_held")), "project").join(found, "project", "left").where(F.coalesce("_found", F.lit(0)) < top)
    places = short.select("project", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_held") + 2 * top)).alias("_place"))
    longest = places.agg(F.coalesce(F.max("_place"), F.lit(0))).first()[0]
    starred = named.orderBy(F.desc("stars"), "repo_id").limit(longest).withColumn(
        "_place", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("stars"), "repo_id")).cast("long"))
    others = places.join(starred, "_place").join(suggested, ["project", "repo_id"], "left_anti").withColumn("fit", F.lit(None).cast("double"))
    columns = ["project", "repo_id", "owner_login", "name", "stars", "fit"]
    return ranked(suggested.select(columns).unionByName(others.select(columns))).select(
        "project", F.col("position").cast("long").alias("position"), "repo_id", "owner_login", "name")

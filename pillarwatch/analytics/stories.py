"""Measure story overlap between companies. A story is a distinct (title, summary) pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import fingerprint
from pillarwatch.operators.graph import connected_components
from pillarwatch.operators.joins import join_lookup
from pillarwatch.sources.scratch import materialize


def get_story_companies(articles: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``story`` fingerprint and ``corp``."""
    return (
        articles.where(_has_title_and_summary())
        .select(_story_fingerprint(), "corp")
        .distinct()
    )


def _has_title_and_summary() -> Column:
    return (F.col("title") != "") & (F.col("summary") != "")


def _story_fingerprint() -> Column:
    return F.when(_has_title_and_summary(), fingerprint("title", "summary")).alias(
        "story"
    )


def find_shared_story_pairs(articles: DataFrame, block_size: int = 256) -> DataFrame:
    """Return company pairs that share stories, with the shared story count and Jaccard similarity.

    Pair generation is unavoidable, but runs only once per distinct set of companies: stories with the
    same set are first collapsed into one weighted story. A blocked self-join then distributes the
    pairs for large sets across many tasks to avoid skew.
    """
    story_companies = materialize(get_story_companies(articles))
    # Identify each company set by its size and two independent 64-bit digests to avoid collecting it.
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "corp")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    company_sets = (
        story_companies.groupBy("story")
        .agg(F.count("*").alias("size"), *digests)
        .where("size > 1")
        .groupBy("size", "digest_1", "digest_2")
        .agg(F.min("story").alias("story"), F.count("*").alias("stories"))
        .select("story", "stories", F.ceil(F.col("size") / block_size).alias("blocks"))
    )
    block_members = materialize(
        join_lookup(story_companies, company_sets, ["story"])
    ).select(
        "story",
        "stories",
        "corp",
        F.pmod(F.xxhash64("corp"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    join_keys = ["story", "block_a", "block_b"]
    left = block_members.toDF("story", "stories", "corp_a", "block_a", "block_b")
    right = block_members.drop("stories").toDF("story", "corp_b", "block_b", "block_a")
    pairs = (
        left.join(right.hint("merge"), join_keys)
        .where("corp_a < corp_b")
        .groupBy("corp_a", "corp_b")
        .agg(F.sum("stories").alias("shared"))
    )
    story_counts = materialize(story_companies.groupBy("corp").count())
    jaccard = F.col("shared") / (
        F.col("stories_a") + F.col("stories_b") - F.col("shared")
    )
    return (
        pairs.join(story_counts.toDF("corp_a", "stories_a"), "corp_a")
        .join(story_counts.toDF("corp_b", "stories_b"), "corp_b")
        .select("corp_a", "corp_b", "shared", jaccard.alias("overlap"))
    )


def compute_shared_story_ratios(articles: DataFrame) -> DataFrame:
    """Compute each company's story count, shared story count and shared ratio without generating pairs."""
    story_companies = materialize(
        articles.select(_story_fingerprint(), "corp").distinct()
    )
    by_story = (
        story_companies.dropna()
        .groupBy("story")
        .agg(F.min("corp").alias("corp"), F.count("*").alias("holders"))
    )
    exclusive_counts = (
        by_story.where("holders = 1")
        .groupBy("corp")
        .agg(F.count("*").alias("exclusive"))
    )
    story_counts = story_companies.groupBy("corp").agg(
        F.count("story").alias("stories")
    )
    counts = story_counts.join(exclusive_counts, "corp", "left").withColumn(
        "shared", F.col("stories") - F.zeroifnull("exclusive")
    )
    return counts.select(
        "corp",
        "stories",
        "shared",
        F.try_divide("shared", "stories").alias("shared_share"),
    )


def group_companies_by_shared_stories(articles: DataFrame) -> DataFrame:
    """Group companies into connected components of the shared-story graph.

    Each story connects its companies to its minimum ``corp``, so the edge count is bounded by the number
    of story-company pairs. Each group is named after its minimum ``corp``.
    """
    story_companies = materialize(get_story_companies(articles))
    by_story = story_companies.groupBy("story").agg(
        F.min("corp").alias("a"), F.count("*").alias("size")
    )
    edges = join_lookup(story_companies, by_story.where("size > 1"), ["story"]).select(
        "a", F.col("corp").alias("b")
    )
    components = connected_components(edges).select(
        F.col("node").alias("corp"), F.col("root").alias("group_name")
    )
    members = articles.select("corp").distinct().join(components, "corp", "left")
    assignments = members.withColumn("group_name", F.coalesce("group_name", "corp"))
    group_sizes = components.groupBy("group_name").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return join_lookup(assignments, group_sizes, ["group_name"], "left").fillna(
        {"group_size": 1}
    )

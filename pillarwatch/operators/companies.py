"""Match rows and file names against the company registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.word_lists import filter_by_word_list
from pillarwatch.schemas import NOUN_PREFIX


def filter_by_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep only rows for the given companies, to avoid unnecessary text processing."""
    return filter_by_word_list(df, companies, "corp")


def match_companies(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """Resolve the file name in ``corp`` to a registered company name and add its ``slug``.

    An exact company name match takes precedence, followed by a unique slug match, with or without the
    ``pre_`` prefix. Unmatched or ambiguous names are left unchanged and get a null slug.
    """
    name_variants = F.array("corp", "slug", F.concat(F.lit(NOUN_PREFIX), "slug"))
    aliases = companies.select(
        "corp", "slug", F.posexplode(name_variants).alias("form", "name")
    )
    company = F.struct("corp", "slug")
    resolved = F.coalesce(
        F.max(F.when(F.col("form") == 0, company)),
        F.when(F.count("*") == 1, F.max(company)),
    )
    lookup = aliases.groupBy("name").agg(
        resolved["corp"].alias("registered"), resolved["slug"].alias("slug")
    )
    matched = join_lookup(
        articles, lookup.withColumnRenamed("name", "corp"), ["corp"], "left"
    )
    return matched.withColumn("corp", F.coalesce("registered", "corp")).drop(
        "registered"
    )


def fill_corp_from_slug(scores: DataFrame, companies: DataFrame) -> DataFrame:
    """Fill a null ``corp`` from the registry when the row's ``slug`` matches exactly one company."""
    lookup = companies.groupBy("slug").agg(
        F.when(F.count("*") == 1, F.max("corp")).alias("owner")
    )
    return (
        join_lookup(scores, lookup, ["slug"], "left")
        .withColumn("corp", F.coalesce("corp", "owner"))
        .drop("owner")
    )

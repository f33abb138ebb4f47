"""Plan search requests and extract articles from stored result pages.

A search is the set of pages that share ``run_id``, ``corp`` and ``ds``. The search site marks the end
of the results with a single-item page, but still responds to requests for later offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.markup import ITEM_FIELDS, PageLayout, extract_page_items
from pillarwatch.functions.periods import (
    MonthRange,
    half_months,
    search_window_month_key,
)
from pillarwatch.operators.cleaning import complete, deduplicate_articles
from pillarwatch.operators.joins import join_lookup
from pillarwatch.schemas import ARTICLE_FIELDS
from pillarwatch.settings import get_shuffle_partitions
from pillarwatch.sources.scratch import materialize

SEARCH_KEY = ("run_id", "corp", "ds")
PAGE_SIZE = 10


def plan_requests(
    companies: DataFrame, months: MonthRange, pages_per_search: int, endpoint: str
) -> DataFrame:
    """Generate one request, with its URL, per company, half-month and result offset. Nothing is fetched."""
    if pages_per_search < 1:
        raise ValueError("a search needs at least one page")
    offsets = F.sequence(
        F.lit(1), F.lit(pages_per_search * PAGE_SIZE), F.lit(PAGE_SIZE)
    )
    # The registry is small, but each row explodes into hundreds, so repartition it first.
    repartitioned = companies.repartition(
        get_shuffle_partitions(companies.sparkSession), "corp"
    )
    return (
        repartitioned.select("corp", F.explode(months.as_array()).alias("time"))
        .select("*", F.inline(half_months("time")))
        .withColumn("start", F.explode(offsets))
        .withColumn("url", request_url(endpoint))
    )


def request_url(endpoint: str) -> Column:
    """Build the request URL from the form-encoded ``corp``, date range ``ds`` to ``de`` and ``start`` offset."""
    query_params = [
        F.concat(F.lit(f"&{name}="), F.col(name).cast("string"))
        for name in ("ds", "de", "start")
    ]
    return F.concat(F.lit(f"{endpoint}?query="), F.url_encode("corp"), *query_params)


def find_unanswered_searches(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the planned requests whose company and half-month have no response in any crawler run."""
    fetched = pages.where(F.col("html").isNotNull()).select("corp", "ds").distinct()
    return requests.join(fetched, ["corp", "ds"], "left_anti").select(requests.columns)


def filter_pages_by_months(pages: DataFrame, months: MonthRange) -> DataFrame:
    """Keep pages from searches within ``months``, filtering on ``ds`` to allow predicate pushdown."""
    first_month, last_month = (
        f"{key[:4]}.{key[4:]}" for key in (months.first, months.last)
    )
    return pages.where(F.col("ds").between(f"{first_month}.01", f"{last_month}.31"))


def parse_pages(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Parse each page's ``html`` into ``items``, dropping the markup so that it is never shuffled."""
    items = extract_page_items("html", layout).alias("items")
    return pages.select(
        "page_id",
        *SEARCH_KEY,
        search_window_month_key("ds").alias("time"),
        "start",
        items,
    )


def explode_items(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per item, with a 1-based ``item_no``."""
    exploded = parsed_pages.select("*", F.posexplode("items").alias("item_no", "item"))
    fields = {name: F.col("item")[name] for name in ITEM_FIELDS}
    return exploded.withColumns({"item_no": F.col("item_no") + 1, **fields}).drop(
        "items", "item"
    )


def extract_all_items(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Extract all items from each distinct page, including incomplete items and those past the search's end."""
    return explode_items(
        parse_pages(pages, layout).select("page_id", "items")
    ).distinct()


def is_incomplete(item: Column) -> Column:
    """Return a condition that is true when an element of ``items`` has a null publisher, title or summary."""
    return item["news"].isNull() | item["title"].isNull() | item["summary"].isNull()


def filter_before_search_end(parsed_pages: DataFrame) -> DataFrame:
    """Keep the pages before each search's end marker, or all of its pages if it has no marker."""
    pages_with_end = _with_search_end(parsed_pages, F.size("items"))
    return pages_with_end.where("end_start IS NULL OR start < end_start").drop(
        "end_start"
    )


def _with_search_end(pages: DataFrame, item_count: Column) -> DataFrame:
    end_offsets = (
        pages.where(item_count == 1)
        .groupBy(*SEARCH_KEY)
        .agg(F.min("start").alias("end_start"))
    )
    return join_lookup(pages, end_offsets, SEARCH_KEY, "left")


def collect_articles(parsed_pages: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the first complete item per summary and ``scope`` from the pages before each search's end.

    ``parsed_pages`` is read more than once, so materialize it first. Duplicate pages need no special
    handling, because their items are deduplicated along with the rest.
    """
    items = complete(explode_items(filter_before_search_end(parsed_pages))).drop(
        "run_id"
    )
    articles = deduplicate_articles(
        items, scope, order=["ds", "start", "page_id", "item_no"]
    )
    return articles.select("page_id", "item_no", "corp", *ARTICLE_FIELDS)


def find_resume_points(
    pages: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Return each search's page counts, end offset and ``next_start``, the first offset still to be fetched."""
    item_counts = parse_pages(pages, layout).select(
        "page_id", *SEARCH_KEY, "start", F.size("items").alias("found")
    )
    pages_with_end = _with_search_end(
        materialize(item_counts.distinct()), F.col("found")
    )

    # The first offset without items is either 1 or follows a stored page, so emit both candidates per page.
    candidate_offsets = F.array(F.col("start"), F.col("start") + PAGE_SIZE, F.lit(1))
    is_stored_page = F.col("position") == 0
    offsets = (
        pages_with_end.select(
            "*", F.posexplode(candidate_offsets).alias("position", "offset")
        )
        .groupBy(*SEARCH_KEY, "end_start", "offset")
        .agg(
            F.count_if(is_stored_page).alias("pages"),
            F.bool_or(is_stored_page & (F.col("found") > 0)).alias("filled"),
        )
    )
    is_past_end = F.coalesce(F.col("offset") > F.col("end_start"), F.lit(False))
    searches = offsets.groupBy(*SEARCH_KEY, "end_start").agg(
        F.sum("pages").alias("pages"),
        F.sum(F.when(is_past_end, F.col("pages")).otherwise(0)).alias(
            "pages_after_end"
        ),
        F.min(F.when(~F.col("filled") & ~is_past_end, F.col("offset"))).alias(
            "next_start"
        ),
    )
    return searches.select(
        *SEARCH_KEY, "pages", "end_start", "pages_after_end", "next_start"
    )

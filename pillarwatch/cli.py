"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.analytics.explain import rescore_with_revised_lexicon
from pillarwatch.analytics.grades import compare_grades
from pillarwatch.analytics.history import rank_companies
from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs import (
    catch_up,
    cells,
    chains,
    deliveries,
    ingest,
    preprocess,
    published,
    scoring,
    training,
)
from pillarwatch.jobs.delivered_scores import score_deliveries
from pillarwatch.jobs.results import read_results, report_results
from pillarwatch.operators.cells import METRICS
from pillarwatch.operators.companies import match_companies
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.records import parse_label_records
from pillarwatch.operators.scores import current_scores
from pillarwatch.plans.catalog import discover_queries
from pillarwatch.schemas import RAW_PREFIX
from pillarwatch.settings import build_session
from pillarwatch.sources import csv_deliveries, csv_files, filesystem
from pillarwatch.sources.models import ModelStore, model_to_dataframe
from pillarwatch.sources.tables import Tables
from pillarwatch.streaming import articles as article_streams
from pillarwatch.streaming import scores as score_streams
from pillarwatch.streaming.arrivals import read_file_stream

log = logging.getLogger(__name__)

_OPTIONS = {
    "--output": {"required": True, "help": "folder for everything that the job stores"},
    "--models": {"required": True, "help": "folder of saved models"},
    "--model": {"default": "sentiment", "help": "name of the model"},
    "--months": {
        "required": True,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "range of yyyyMM months",
    },
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the month before this day is covered",
    },
    "--runs": {
        "required": True,
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("START", "END"),
    },
    "--attempt": {"default": "1", "help": "a new name redoes the finished stages"},
    "--companies": {
        "nargs": "+",
        "help": "registered names; by default all, or in a monthly run all active",
    },
    "--year": {"required": True, "type": int},
    "--metrics": {"nargs": "+", "choices": METRICS, "default": METRICS},
    "--keys": {"required": True, "nargs": "+", "help": "row keys to fetch"},
    "--cell-table": {"required": True, "choices": sorted(cells.CELL_TABLES)},
    "--results": {
        "help": "a job's output folder, or a folder of score CSV; by default the score log is read"
    },
    "--delivery": {
        "required": True,
        "help": "name of the delivery; one that was merged before is skipped",
    },
    "--revised-terms": {
        "required": True,
        "help": "Parquet table of the new term lists",
    },
    "--raw-csv": {"help": "read collected articles from CSV files with a header"},
    "--noun-csv": {"help": "read noun articles from CSV files per company"},
    "--noun-header": {"action": "store_true", "help": "the noun files have a header"},
    "--labelled-csv": {"help": "read labelled articles from CSV files with a header"},
    "--score-csv": {"help": "read scores from CSV files, each by its own layout"},
    "--article-csv": {
        "help": "read raw and noun articles from CSV files named by company or slug"
    },
    "--ratings-csv": {
        "help": "read ratings from CSV files with a header: user, item, rating"
    },
    "--landing": {"required": True, "help": "folder in which Parquet files arrive"},
    "--files-per-batch": {"type": int},
    "--interval": {
        "help": "keep running, e.g. '1 minute'; by default stop when all files are done"
    },
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_MODEL_OPTIONS = ("--models", "--model")
_NOUN_FILE_OPTIONS = ("--noun-csv", "--noun-header")
_STREAM_OPTIONS = ("--landing", "--output", "--files-per-batch", "--interval")


class CommandContext:
    """A command's parsed options and accessors for the inputs they specify."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.tables = Tables(spark, options.tables)

    def model(self) -> tuple[ModelStore, str]:
        return ModelStore(self.spark, self.options.models), self.options.model

    def months(self) -> MonthRange:
        return MonthRange(*self.options.months)

    def labelled(self) -> DataFrame:
        csv_path = self.options.labelled_csv
        return (
            csv_deliveries.read_labelled_files(self.spark, csv_path)
            if csv_path
            else self.tables["labelled_articles"]
        )

    def news(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        articles = (
            self._noun_files()
            if getattr(self.options, "noun_csv", None)
            else self.tables["noun_articles"]
        )
        return articles, self.tables["esg_terms"], self.tables["companies"]

    def _noun_files(self) -> DataFrame:
        csv_path = self.options.noun_csv
        companies = self.tables["companies"]
        file_companies = match_companies(
            csv_files.list_companies_with_files(self.spark, csv_path), companies
        )
        for unmatched in file_companies.where("slug IS NULL").toLocalIterator():
            log.warning(
                "the articles filed as %r match no single company and are not scored",
                unmatched.corp,
            )
        articles = csv_files.read_article_files(
            self.spark, csv_path, self.options.noun_header
        )
        return match_companies(articles, companies).drop("slug")

    def registry(self) -> DataFrame | None:
        """Return the companies table, or None if it is missing, for commands where it is optional."""
        return (
            self.tables["companies"]
            if filesystem.exists(self.spark, self.tables.path("companies"))
            else None
        )

    def scores(self) -> DataFrame:
        if self.options.results:
            return read_results(self.spark, self.options.results, self.registry())
        return current_scores(self.tables["score_history"])

    def read(self, *names: str) -> list[DataFrame]:
        return [self.tables[name] for name in names]

    def follow(self, start_query: Callable, table: str, *inputs: object) -> None:
        """Start a streaming query over the incoming files of ``table`` and block until it terminates."""
        stream = read_file_stream(
            self.spark, self.options.landing, table, self.options.files_per_batch
        )
        start_query(
            stream, *inputs, self.options.output, interval=self.options.interval
        ).awaitTermination()


_COMMANDS: dict[
    str, tuple[Callable[[CommandContext], DataFrame | None], Sequence[str]]
] = {}


def _command(name: str, *options: str) -> Callable:
    def register(action: Callable) -> Callable:
        _COMMANDS[name] = action, options
        return action

    return register


@_command("ingest-history", "--months", "--output")
def _ingest_history(request: CommandContext) -> DataFrame:
    """Extract each company's articles from stored search pages for a range of months."""
    return ingest.ingest_history(
        request.tables["search_pages"], request.months(), request.options.output
    )


@_command("ingest-month", "--run-date", "--output")
def _ingest_month(request: CommandContext) -> DataFrame:
    """Extract last month's articles for active companies from stored search pages."""
    inputs = request.read("search_pages", "companies")
    return ingest.ingest_month(
        *inputs, request.options.run_date, request.options.output
    )


@_command("preprocess", "--output", "--raw-csv")
def _preprocess(request: CommandContext) -> DataFrame:
    """Extract nouns from raw article summaries."""
    csv_path = request.options.raw_csv
    raw = (
        csv_files.read_raw_files(request.spark, csv_path)
        if csv_path
        else request.tables["raw_articles"]
    )
    file_companies = (
        csv_files.list_companies_with_files(request.spark, csv_path, RAW_PREFIX)
        if csv_path
        else None
    )
    return preprocess.preprocess_articles(
        raw, request.tables["noun_dictionary"], request.options.output, file_companies
    )


@_command("preprocess-labels", "--output")
def _preprocess_labels(request: CommandContext) -> DataFrame:
    """Build the training file from hand-labelled sheets."""
    return preprocess.preprocess_labels(
        *request.read("csv_records", "noun_dictionary"), request.options.output
    )


@_command("train", *_MODEL_OPTIONS, "--labelled-csv")
def _train(request: CommandContext) -> DataFrame:
    """Train the sentiment model and save it."""
    return model_to_dataframe(
        request.spark, training.train_model(request.labelled(), *request.model())
    )


@_command("evaluate", *_MODEL_OPTIONS, "--labelled-csv")
def _evaluate(request: CommandContext) -> DataFrame:
    """Measure a saved model's accuracy."""
    return training.evaluate_model(request.labelled(), *request.model())


@_command(
    "backfill",
    "--months",
    *_MODEL_OPTIONS,
    "--output",
    "--companies",
    "--labelled-csv",
    *_NOUN_FILE_OPTIONS,
)
def _backfill(request: CommandContext) -> DataFrame:
    """Train a model and score a range of months, leaving other months and companies unchanged."""
    options = request.options
    inputs = (request.labelled(), *request.news())
    return scoring.backfill(
        *inputs, request.months(), *request.model(), options.output, options.companies
    )


@_command("adopt-scores", "--output")
def _bootstrap_scores(request: CommandContext) -> DataFrame:
    """Bootstrap a results folder from the current rows of the score log."""
    return scoring.bootstrap_from_score_log(
        *request.read("score_history", "companies"), request.options.output
    )


@_command(
    "score-deliveries", *_MODEL_OPTIONS, "--output", "--labelled-csv", "--article-csv"
)
def _score_deliveries(request: CommandContext) -> DataFrame:
    """Train on delivered label sheets and score delivered article files, quarantining malformed records."""
    spark = request.spark
    options = request.options
    tables = request.tables
    label_path = options.labelled_csv
    article_path = options.article_csv
    sheets = (
        csv_deliveries.read_label_sheets(spark, label_path)
        if label_path
        else parse_label_records(tables["csv_records"])
    )
    records = (
        csv_deliveries.read_article_records(spark, article_path)
        if article_path
        else tables["csv_records"]
    )
    lookup_tables = request.read("noun_dictionary", "esg_terms", "companies")
    return score_deliveries(
        sheets, records, *lookup_tables, *request.model(), options.output
    )


@_command(
    "score-month",
    "--run-date",
    *_MODEL_OPTIONS,
    "--output",
    "--companies",
    *_NOUN_FILE_OPTIONS,
)
def _score_month(request: CommandContext) -> DataFrame:
    """Score last month with a saved model."""
    options = request.options
    return scoring.score_month(
        *request.news(),
        options.run_date,
        *request.model(),
        options.output,
        options.companies,
    )


@_command("classify", *_MODEL_OPTIONS, "--output")
def _classify(request: CommandContext) -> DataFrame:
    """Classify every article with a saved model and store the predictions."""
    return scoring.classify_and_store(
        request.tables["noun_articles"], *request.model(), request.options.output
    )


@_command("rescore", "--revised-terms", "--months", "--output", "--save")
def _rescore(request: CommandContext) -> DataFrame:
    """Recompute scores from stored predictions with a revised lexicon and show the months that change."""
    spark, options = request.spark, request.options
    classified = scoring.classified_articles_table(spark, options.output).read()
    old = Lexicon(request.tables["esg_terms"])
    revised = Lexicon(spark.read.parquet(options.revised_terms))
    return rescore_with_revised_lexicon(
        classified, old, revised, request.tables["companies"], request.months()
    )


@_command("refresh-month", "--run-date", *_MODEL_OPTIONS, "--output", "--attempt")
def _refresh_month(request: CommandContext) -> DataFrame:
    """Ingest, preprocess and score last month, resuming after a failure."""
    options = request.options
    inputs = request.read("search_pages", "noun_dictionary", "esg_terms", "companies")
    return chains.refresh_month(
        *inputs, options.run_date, *request.model(), options.output, options.attempt
    )


@_command("rebuild-history", "--months", *_MODEL_OPTIONS, "--output", "--attempt")
def _rebuild_history(request: CommandContext) -> DataFrame:
    """Ingest, preprocess, train and score a range of months, resuming after a failure."""
    options = request.options
    inputs = request.read(
        "search_pages", "noun_dictionary", "labelled_articles", "esg_terms", "companies"
    )
    return chains.rebuild_history(
        *inputs, request.months(), *request.model(), options.output, options.attempt
    )


@_command("catch-up", "--runs", *_MODEL_OPTIONS, "--output")
def _catch_up(request: CommandContext) -> DataFrame:
    """Execute all unfinished monthly runs of a schedule."""
    return catch_up.catch_up(
        *request.news(), *request.options.runs, *request.model(), request.options.output
    )


@_command("restate", "--runs", *_MODEL_OPTIONS, "--output")
def _restate(request: CommandContext) -> DataFrame:
    """Rescore the company-months that have late-arriving articles."""
    options = request.options
    return catch_up.restate_late_months(
        *request.news(), *options.runs, *request.model(), options.output
    )


@_command(
    "publish-cells",
    "--year",
    "--metrics",
    *_MODEL_OPTIONS,
    "--output",
    *_NOUN_FILE_OPTIONS,
)
def _publish_cells(request: CommandContext) -> DataFrame:
    """Score a year and publish it as key-value cells."""
    options = request.options
    return cells.publish_score_cells(
        *request.news(), options.year, options.metrics, *request.model(), options.output
    )


@_command("load-ratings", "--output", "--ratings-csv")
def _load_ratings(request: CommandContext) -> DataFrame:
    """Upsert ratings into their cell table."""
    if request.options.ratings_csv:
        return cells.load_rating_files(
            request.spark, request.options.ratings_csv, request.options.output
        )
    return cells.load_ratings(request.tables["rating_writes"], request.options.output)


@_command("mirror-scores", "--output")
def _mirror_scores(request: CommandContext) -> None:
    """Upsert the score log into its cell table."""
    cells.mirror_scores(
        *request.read("score_history", "companies"), request.options.output
    )


@_command("fetch", "--cell-table", "--keys", "--output", "--save")
def _fetch(request: CommandContext) -> DataFrame:
    """Fetch the stored scores or ratings for the given row keys, one row per cell."""
    options = request.options
    return cells.fetch_stored_cells(
        request.spark, options.output, options.cell_table, options.keys
    )


@_command("look-up", "--keys", "--output")
def _look_up(request: CommandContext) -> DataFrame:
    """Fetch the stored ratings for the given row keys."""
    return cells.look_up_ratings(
        request.spark, request.options.output, request.options.keys
    )


@_command("load-articles", "--output")
def _load_articles(request: CommandContext) -> DataFrame:
    """Load delivered article records into a typed table."""
    return deliveries.load_article_records(
        request.tables["csv_records"], request.options.output
    )


@_command("archive", "--delivery", "--output")
def _archive(request: CommandContext) -> None:
    """Merge raw articles into the deduplicated archive, keeping the first occurrence of each."""
    archive = deliveries.ArticleArchive(
        request.spark, f"{request.options.output}/archive"
    )
    archive.merge(request.tables["raw_articles"], request.options.delivery)


@_command("load-scores", "--output")
def _load_scores(request: CommandContext) -> DataFrame:
    """Consolidate delivered score records into a typed table."""
    return deliveries.load_score_records(
        request.tables["csv_records"], request.options.output
    )


@_command("compact-scores", "--output")
def _compact_scores(request: CommandContext) -> DataFrame:
    """Compact the score log to one row per company and month."""
    return published.compact_history(
        request.tables["score_history"], request.options.output
    )


@_command("report", "--score-csv", "--save")
def _report(request: CommandContext) -> DataFrame:
    """Show published scores as a time series."""
    if request.options.score_csv:
        scores = csv_deliveries.read_score_files(
            request.spark, request.options.score_csv, request.registry()
        )
    else:
        scores = request.tables["score_history"]
    return published.report_scores(scores, "published_scores")


@_command("trend", "--results", "--save")
def _trend(request: CommandContext) -> DataFrame:
    """Show each company's monthly scores, and its yearly scores alongside agency grades."""
    return report_results(request.scores(), request.tables["agency_grades"])


@_command("rank", "--results", "--save")
def _rank(request: CommandContext) -> DataFrame:
    """Rank companies by their share of positive news, per year and pillar."""
    return rank_companies(request.scores())


@_command("compare-grades", "--results", "--year", "--save")
def _compare_grades(request: CommandContext) -> DataFrame:
    """Compare a year's indicators with agency grades."""
    return compare_grades(
        request.scores(), request.tables["agency_grades"], request.options.year
    )


@_command("stream-pages", *_STREAM_OPTIONS)
def _stream_pages(request: CommandContext) -> None:
    """Ingest and deduplicate articles as pages arrive."""
    request.follow(article_streams.start_page_ingest, "search_pages")


@_command("stream-crawl-health", *_STREAM_OPTIONS)
def _stream_crawl_health(request: CommandContext) -> None:
    """Count rejected requests and malformed items per hour as pages arrive."""
    request.follow(article_streams.start_crawl_health, "search_pages")


@_command("stream-nouns", *_STREAM_OPTIONS)
def _stream_nouns(request: CommandContext) -> None:
    """Append new summaries and their extracted nouns as raw articles arrive."""
    request.follow(
        article_streams.start_preprocessing,
        "raw_articles",
        request.tables["noun_dictionary"],
    )


@_command("stream-monthly-scores", *_STREAM_OPTIONS, *_MODEL_OPTIONS)
def _stream_monthly_scores(request: CommandContext) -> None:
    """Update monthly counters as noun articles arrive."""
    request.follow(
        score_streams.start_monthly_scores,
        "noun_articles",
        request.tables["esg_terms"],
        *request.model(),
    )


@_command("stream-running-scores", *_STREAM_OPTIONS, *_MODEL_OPTIONS)
def _stream_running_scores(request: CommandContext) -> None:
    """Update yearly counters using the frozen model as noun articles arrive."""
    request.follow(
        score_streams.start_running_scores,
        "noun_articles",
        request.tables["esg_terms"],
        *request.model(),
    )


@_command("stream-alerts", *_STREAM_OPTIONS, *_MODEL_OPTIONS)
def _stream_alerts(request: CommandContext) -> None:
    """Raise alerts on negative news as noun articles arrive."""
    inputs = request.read("esg_terms", "companies")
    request.follow(
        score_streams.start_negative_alerts, "noun_articles", *inputs, *request.model()
    )


@_command("stream-cells", *_STREAM_OPTIONS)
def _stream_cells(request: CommandContext) -> None:
    """Mirror incoming score rows as key-value cells."""
    request.follow(
        score_streams.start_score_cells, "score_history", request.tables["companies"]
    )


@_command("query", "name", "--save")
def _query(request: CommandContext) -> DataFrame:
    """Run a predefined query."""
    return discover_queries()[request.options.name](
        request.spark, request.options.tables
    )


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="pillarwatch", description="ESG indicators from company news."
    )
    parser.add_argument("--tables", default=".", help="folder of the input tables")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, save=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, then save its result or print the first rows."""
    result = options.action(CommandContext(spark, options))
    if options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show()


def main() -> None:
    options = parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pillarwatch").setLevel(logging.INFO)
    run(build_session(), options)

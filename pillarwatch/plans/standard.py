"""Reporting periods, names and model store helpers used by the predefined queries."""

from datetime import UTC, date, datetime

from pillarwatch.functions.periods import MonthRange
from pillarwatch.operators.sentiment import train
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.scratch import new_scratch_path
from pillarwatch.sources.tables import Tables

# The history was backfilled through October 2021. Monthly runs cover the later months.
HISTORY = MonthRange("201501", "202110")
ALL_MONTHS = MonthRange("201501", "202212")
RUN_DATE = date(2021, 12, 2)
FIRST_RUN = datetime(2021, 12, 2, 5, 23, tzinfo=UTC)
LAST_RUN = datetime(2023, 1, 2, 5, 23, tzinfo=UTC)
REPORT_YEAR = 2021

MODEL_NAME = "sentiment"


def create_empty_model_store(tables: Tables) -> ModelStore:
    """Create an empty model store in scratch space."""
    return ModelStore(tables.spark, new_scratch_path(tables.spark, "models"))


def create_trained_model_store(tables: Tables) -> ModelStore:
    """Create a model store containing the standard model, for jobs that load a saved model."""
    model_store = create_empty_model_store(tables)
    model_store.save(MODEL_NAME, train(tables["labelled_articles"]))
    return model_store

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pillarwatch.operators.sentiment import train
from pillarwatch.schemas import TABLE_SCHEMAS
from pillarwatch.settings import (
    BROADCAST_BYTES_KEY,
    WORD_LIST_ENTRIES_KEY,
    build_session,
)
from pillarwatch.sources.models import ModelStore
from tests import examples
from tests.comparison import connect_duckdb
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        # The tests run thousands of tiny plans, which don't benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.driver.memory": "2g",
        "spark.ui.showConsoleProgress": "false",
        # An unusual UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Build a DataFrame from rows and a DDL schema or input table name. Short rows are padded with nulls."""

    def create_df(schema: str, rows: Sequence[tuple]) -> DataFrame:
        struct_type = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
        records = [dict(zip(struct_type.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """The directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folder(sample_tables, tmp_path_factory) -> str:
    """A directory containing the smallest sample tables, with edge-case rows appended to each."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        sample = pq.read_table(f"{sample_tables}/sf0.001/{name}.parquet")
        schema = pa.schema([field.with_nullable(True) for field in sample.schema])
        edge_cases = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in EDGE_CASE_ROWS[name]], schema
        )
        pq.write_table(
            pa.concat_tables([sample.cast(schema), edge_cases]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def larger_folder(sample_tables) -> str:
    """A directory containing sample tables large enough for statistical assertions."""
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def database(folder):
    with connect_duckdb(folder) as connection:
        yield connection


@pytest.fixture(scope="session")
def larger_database(larger_folder):
    with connect_duckdb(larger_folder) as connection:
        yield connection


@pytest.fixture
def nothing_fits(spark) -> Iterator[None]:
    """Treat every lookup table and word list as too large to broadcast or hold in task memory."""
    limits = {
        BROADCAST_BYTES_KEY: "-1",
        WORD_LIST_ENTRIES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key in limits:
        spark.conf.unset(key)


@pytest.fixture(params=["held in tasks", "joined"])
def either_strategy(request) -> None:
    """Run a test once with in-memory lookups and once with shuffle joins."""
    if request.param == "joined":
        request.getfixturevalue("nothing_fits")


@pytest.fixture(scope="session")
def labelled(frame) -> DataFrame:
    return frame("labelled_articles", examples.LABELLED)


@pytest.fixture(scope="session")
def terms(frame) -> DataFrame:
    return frame("esg_terms", examples.TERMS)


@pytest.fixture(scope="session")
def companies(frame) -> DataFrame:
    return frame("companies", examples.COMPANIES)


@pytest.fixture(scope="session")
def dictionary(frame) -> DataFrame:
    return frame("noun_dictionary", examples.NOUNS)


@pytest.fixture(scope="session")
def model(labelled):
    return train(labelled)


@pytest.fixture(scope="session")
def models(spark, model, tmp_path_factory) -> ModelStore:
    """A model store with the example model saved as ``example``."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    store.save("example", model)
    return store

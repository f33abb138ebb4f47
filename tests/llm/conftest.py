from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm import corpora


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[dict[int, str | None]], DataFrame]:
    """Build a multi-partition DataFrame from texts keyed by document ID."""
    return lambda texts: frame(
        "doc_id bigint, text string", list(texts.items())
    ).repartition(3)


@pytest.fixture(scope="session")
def untidy(frame) -> Callable[[dict[int, str | None]], DataFrame]:
    """Like ``documents``, but with duplicate rows, a null ID and column names that collide with the operators' own."""

    def create_df(texts: dict[int, str | None]) -> DataFrame:
        rows = list(texts.items())
        rows += [
            *rows[::4],
            *((doc_id, None) for doc_id, _ in rows[:2]),
            *((None, text) for _, text in rows[:1]),
        ]
        extra_columns_ddl = ", ".join(
            f"{name} string" for name in corpora.CLASHING_COLUMNS
        )
        return frame(
            f"doc_id bigint, text string, {extra_columns_ddl}", rows
        ).repartition(3)

    return create_df

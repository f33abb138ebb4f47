"""Match text against word lists, using an in-memory lookup for small lists and a join for large ones."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import is_in_word_list
from pillarwatch.operators.joins import join_lookup
from pillarwatch.settings import get_word_list_limit
from pillarwatch.sources.scratch import materialize

_MAX_LOCAL_WORD_LENGTH = 256


def collect_word_list_if_small(words_df: DataFrame, word_col: str) -> pa.Table | None:
    """Collect a word list as an Arrow table, or return None if it is too large to hold in a task.

    The size check caps both the number and the length of the words fetched to the driver.
    """
    limit = get_word_list_limit(words_df.sparkSession)
    bounded_df = words_df.withColumn(
        word_col,
        F.when(F.octet_length(word_col) <= _MAX_LOCAL_WORD_LENGTH, F.col(word_col)),
    )
    table = bounded_df.limit(limit + 1).toArrow()
    return table if len(table) <= limit and not table[word_col].null_count else None


def filter_by_word_list(df: DataFrame, words_df: DataFrame, word_col: str) -> DataFrame:
    """Keep rows whose ``word_col`` value is in ``words_df``. Small lists use a filter instead of a semi join."""
    local_words = collect_word_list_if_small(words_df.select(word_col), word_col)
    if local_words is None:
        return join_lookup(
            df, words_df.select(word_col).distinct(), [word_col], "left_semi"
        )
    return df.where(is_in_word_list(word_col, local_words[word_col].to_pylist()))


def distinct_word_lengths(words_df: DataFrame, word_col: str) -> list[int]:
    """Return the sorted distinct non-zero word lengths. There are fewer than sqrt(2 * total characters)."""
    lengths_df = (
        words_df.select(F.length(word_col).alias("length"))
        .where("length > 0")
        .distinct()
    )
    return sorted(row.length for row in lengths_df.collect())


def translate_tokens(
    df: DataFrame, tokens: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Map each row's tokens, in order, through a lookup table of any size into ``output_col``.

    ``lookup_df`` has one row per ``token`` with its ``meaning``, an array of strings. Unmatched tokens
    are dropped. Each ``collect_list`` group is bounded by the tokens of a single input row.
    """
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    exploded_df = indexed_df.select(
        "_row", F.posexplode(tokens).alias("position", "token")
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct("position", "meaning")))
    translated_df = (
        join_lookup(exploded_df, lookup_df, ["token"])
        .groupBy("_row")
        .agg(F.flatten(sorted_matches["meaning"]).alias(output_col))
    )
    joined_df = indexed_df.join(translated_df, "_row", "left").drop("_row")
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array()))

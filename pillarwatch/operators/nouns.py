"""Dictionary-based noun extraction.

Korean attaches particles and endings after the noun, so nouns are extracted by longest prefix match
against a dictionary. :mod:`pillarwatch.learning.morphology` is more thorough, but more expensive.
"""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import join_tokens, prefixes, tokenize
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.word_lists import (
    collect_word_list_if_small,
    translate_tokens,
)


class NounDictionary:
    """Known nouns, built from a table with a ``noun`` column. Duplicate and empty entries are ignored.

    A dictionary within the session's word list limit is matched in an Arrow UDF, with no shuffle.
    A larger one is joined to the distinct tokens of the text.
    """

    def __init__(self, dictionary: DataFrame):
        self._rows = dictionary.select("noun")
        self.nouns = self._rows.distinct()

    @cached_property
    def _local(self) -> pa.Table | None:
        return collect_word_list_if_small(self._rows.where(F.col("noun") != ""), "noun")

    def longest(self) -> int:
        """Return the length of the longest noun, or 0 if the dictionary is empty."""
        return self.nouns.agg(F.max(F.length("noun"))).first()[0] or 0

    def with_nouns(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a non-null ``nouns`` array extracted from ``text_col``, preserving order and duplicates."""
        if self._local is not None:
            return df.withColumn(
                "nouns", _match_nouns_locally(text_col, self._local["noun"])
            )
        tokens = df.select(F.explode(tokenize(text_col)).alias("token")).distinct()
        candidates = tokens.withColumn(
            "noun", F.explode(prefixes(F.col("token"), self.longest()))
        )
        # Longer prefixes of a token sort after shorter ones, so max picks the longest match.
        lookup = (
            join_lookup(candidates, self.nouns, ["noun"])
            .groupBy("token")
            .agg(F.array(F.max("noun")).alias("meaning"))
        )
        return translate_tokens(df, tokenize(text_col), lookup, "nouns")

    def reduce_summaries(self, articles: DataFrame) -> DataFrame:
        """Replace each ``summary`` with its nouns, each preceded by a space, or with null if it has none."""
        reduced = self.with_nouns(articles, "summary").withColumn(
            "summary", join_tokens("nouns")
        )
        return reduced.select(articles.columns)


def _match_nouns_locally(text_col: str, nouns: pa.ChunkedArray) -> Column:
    @F.arrow_udf("array<string>")
    def match_longest_nouns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = pc.utf8_length(nouns)
        nouns_by_length = {
            n: nouns.filter(pc.equal(lengths, n))
            for n in sorted(lengths.unique().to_pylist())
        }
        for texts in batches:
            tokens = pc.utf8_split_whitespace(texts.fill_null(""))
            encoded = tokens.flatten().dictionary_encode()
            longest_match = pa.nulls(len(encoded.dictionary), encoded.dictionary.type)
            for length, candidates in nouns_by_length.items():
                prefix = pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
                longest_match = pc.if_else(
                    pc.is_in(prefix, candidates), prefix, longest_match
                )
            matches = longest_match.take(encoded.indices)
            match_flags = pa.concat_arrays(
                [pa.array([0], pa.int32()), matches.is_valid().cast(pa.int32())]
            )
            yield pa.ListArray.from_arrays(
                pc.cumulative_sum(match_flags).take(tokens.offsets), matches.drop_null()
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it again.
    return match_longest_nouns.asNondeterministic()(text_col)

"""Match tokens against the term lists of the three ESG pillars.

A hit is one occurrence of a token that equals a term. A term in several pillars counts for each of them.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import filter_tokens_in_list
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.word_lists import (
    collect_word_list_if_small,
    translate_tokens,
)
from pillarwatch.schemas import HIT_COLUMN_BY_PILLAR, PILLARS


class Lexicon:
    """Per-pillar term lists, built from a table of ``pillar`` and ``term``. Duplicate rows are ignored.

    Lists within the session's word list limit are inlined as hash sets, so counting hits needs no
    shuffle. Larger lists fall back to a join.
    """

    def __init__(self, terms: DataFrame):
        self._rows = terms.select("pillar", "term").where(
            F.col("pillar").isin(*PILLARS)
        )
        self.entries = self._rows.distinct()
        self.terms = self._rows.select("term").distinct()

    @cached_property
    def _local(self) -> dict[str, set[str]] | None:
        table = collect_word_list_if_small(self._rows, "term")
        if table is None:
            return None
        entries = table.to_pylist()
        return {
            p: {entry["term"] for entry in entries if entry["pillar"] == p}
            for p in PILLARS
        }

    @property
    def fits_tasks(self) -> bool:
        """Whether the lexicon is small enough to count hits without a join, which also works in streaming."""
        return self._local is not None

    def memberships(self) -> DataFrame:
        """Return one row per ``term`` with a 0/1 membership flag in each pillar's hit column."""
        flags = [
            F.max((F.col("pillar") == p).cast("bigint")).alias(HIT_COLUMN_BY_PILLAR[p])
            for p in PILLARS
        ]
        return self._rows.groupBy("term").agg(*flags)

    def without_shared_terms(self) -> "Lexicon":
        """Return a lexicon that excludes terms belonging to more than one pillar."""
        pillar_counts = self.entries.groupBy("term").agg(
            F.min("pillar").alias("pillar"), F.count("*").alias("n")
        )
        return Lexicon(pillar_counts.where("n = 1"))

    def with_hits(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Add ``e_hits``, ``s_hits`` and ``g_hits`` counted from ``tokens``. Rows failing ``condition`` get zeros."""
        if condition is not None:
            masked = {
                "_all_tokens": F.col("tokens"),
                "tokens": F.when(condition, F.col("tokens")).otherwise(F.array()),
            }
            return (
                self.with_hits(df.withColumns(masked))
                .drop("tokens")
                .withColumnRenamed("_all_tokens", "tokens")
            )
        if self._local is not None:
            # Most tokens match no term, so pre-filter against all terms before checking each pillar.
            matched, values_by_pillar = self.with_terms(df, "_found"), self._local
        else:
            by_term = self.entries.groupBy(F.col("term").alias("token"))
            lookup = by_term.agg(F.collect_list("pillar").alias("meaning"))
            matched, values_by_pillar = translate_tokens(
                df, F.col("tokens"), lookup, "_found"
            ), {p: [p] for p in PILLARS}
        hits = {
            HIT_COLUMN_BY_PILLAR[p]: F.size(
                filter_tokens_in_list("_found", values_by_pillar[p])
            ).cast("bigint")
            for p in PILLARS
        }
        return matched.withColumns(hits).drop("_found")

    def with_terms(self, df: DataFrame, output_col: str = "terms") -> DataFrame:
        """Add a column of the ``tokens`` found in any pillar, preserving order and duplicates."""
        if self._local is not None:
            return df.withColumn(
                output_col,
                filter_tokens_in_list("tokens", set().union(*self._local.values())),
            )
        lookup = self.terms.select(
            F.col("term").alias("token"), F.array("term").alias("meaning")
        )
        return translate_tokens(df, F.col("tokens"), lookup, output_col)

    def term_counts(self, df: DataFrame, *keys: str) -> DataFrame:
        """Count ``hits`` per key and matched ``term``, regardless of pillar."""
        # explode_outer stops the optimizer from adding an empty-array filter that would tokenize again.
        occurrences = self.with_terms(df).select(
            *keys, F.explode_outer("terms").alias("term")
        )
        return (
            occurrences.dropna(subset="term")
            .groupBy(*keys, "term")
            .agg(F.count("*").alias("hits"))
        )

    def with_pillars(self, df: DataFrame) -> DataFrame:
        """Join to the lexicon on ``term``, repeating each row once per matching ``pillar``."""
        return join_lookup(df, self.entries, ["term"])


def unpivot_pillar_hits(df: DataFrame) -> DataFrame:
    """Unpivot the three hit columns into rows of ``pillar`` and ``hits``, dropping pillars with no hits."""
    entries = [
        F.struct(F.lit(p).alias("pillar"), F.col(HIT_COLUMN_BY_PILLAR[p]).alias("hits"))
        for p in PILLARS
    ]
    return (
        df.select("*", F.inline(F.array(*entries)))
        .drop(*HIT_COLUMN_BY_PILLAR.values())
        .where("hits > 0")
    )

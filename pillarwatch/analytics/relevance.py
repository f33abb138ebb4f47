"""Measure how much irrelevant search results contribute to each company's counts."""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import ascii_lower, substrings
from pillarwatch.operators.cleaning import with_summary
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.scores import sum_columns
from pillarwatch.operators.word_lists import (
    collect_word_list_if_small,
    translate_tokens,
    distinct_word_lengths,
)
from pillarwatch.schemas import HIT_COLUMN_BY_PILLAR


def measure_search_relevance(
    articles: DataFrame,
    dictionary: NounDictionary,
    lexicon: Lexicon,
    companies: DataFrame,
) -> DataFrame:
    """Count raw articles and hits per company and relevance category.

    ``relevance`` is ``own`` if the title or summary contains the company's name, ``other`` if it contains
    only other registered names, and ``none`` otherwise. Matching is case-insensitive for ASCII letters only.
    """
    texts = F.transform(F.array_compact(F.array("title", "summary")), ascii_lower)
    article_texts = with_summary(articles).select(
        "corp", "summary", texts.alias("texts")
    )
    has_own_name = (F.col("corp") != "") & F.exists(
        "texts", lambda text: text.contains(ascii_lower("corp"))
    )
    relevance = (
        F.when(has_own_name, "own").when(F.col("names_any"), "other").otherwise("none")
    )
    names = (
        companies.select(ascii_lower("corp").alias("name"))
        .where("name != ''")
        .distinct()
    )
    article_nouns = dictionary.with_nouns(
        _with_mentions(article_texts, names), "summary"
    )
    article_hits = lexicon.with_hits(
        article_nouns.select(
            "corp", relevance.alias("relevance"), F.col("nouns").alias("tokens")
        )
    )
    return article_hits.groupBy("corp", "relevance").agg(
        F.count("*").alias("articles"), *sum_columns(*HIT_COLUMN_BY_PILLAR.values())
    )


def _with_mentions(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add a ``names_any`` flag indicating whether any of the ``texts`` contains a company name.

    Registries within the word list size limit are matched in one pass per text using Aho-Corasick.
    Larger registries are joined to the texts' substrings.
    """
    collected_names = collect_word_list_if_small(names, "name")
    if collected_names is not None:
        return df.withColumn(
            "names_any", _contains_any("texts", collected_names["name"].to_pylist())
        )
    lengths = distinct_word_lengths(names, "name")
    candidates = F.flatten(
        F.transform("texts", lambda text: F.flatten(substrings(text, lengths)))
    )
    name_lookup = names.select(
        F.col("name").alias("token"), F.array("name").alias("meaning")
    )
    with_matches = translate_tokens(
        df, F.array_distinct(candidates), name_lookup, "named"
    )
    return with_matches.withColumn("names_any", F.size("named") > 0).drop("named")


def _contains_any(texts_column: str, names: list[str]) -> Column:
    @F.arrow_udf("boolean")
    def contains_any_name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for name in names:
            automaton.add_word(name)
        automaton.make_automaton()
        for batch in batches:
            yield pa.array(
                [
                    any(any(automaton.iter(text)) for text in row)
                    for row in batch.to_pylist()
                ],
                pa.bool_(),
            )

    return contains_any_name(texts_column) if names else F.lit(False)

"""Extract nouns using morphology learnt from the corpus.

Plain dictionary matching misses the later nouns of a compound, out-of-dictionary nouns, and words
that start with punctuation. This module analyses each distinct word in the corpus once:

1. Suffixes that follow many different dictionary nouns are treated as particles.
2. An out-of-dictionary stem is a noun if it occurs with several particles, or both alone and with one.
3. Suffixes shared by many recurring words that never take a particle are treated as predicate endings.
4. Every other word is segmented into the minimum-cost sequence of nouns and an optional final particle.

Everything learnt is kept in DataFrames, so it can be any size. The analyses are then joined back to
the text.
"""

import math
import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import fingerprint, join_tokens, substrings, tokenize
from pillarwatch.operators.cleaning import token_rows
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.word_lists import translate_tokens, distinct_word_lengths
from pillarwatch.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Alphanumeric words, optionally joined as in "R&D". A leading digit is rejected to exclude amounts.
_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{N}]*+(?:[&-][\p{L}\p{N}]++)*+"
_MIN_PARTICLE_SHARE = 0.03
_MIN_SUPPORT = 3
_PREDICATE_LENGTH = 2

# Two dictionary nouns cost less than one learnt noun, so compounds split. Unknown nouns cost the most.
_PARTICLE_COST = 0.4
_LISTED_COST = 1.0
_LEARNT_COST = 2.5
_GUESS_COST = 3.0
_GUESS_COST_PER_LETTER = 0.5


def analyse_summaries(articles: DataFrame, dictionary: NounDictionary) -> DataFrame:
    """Replace each ``summary`` with its nouns, in the same format as plain dictionary matching."""
    token_counts = token_rows(articles).groupBy("token").count()
    words = F.regexp_extract_all(
        F.regexp_replace(_normalise_unicode("token"), r"\p{Cf}", ""),
        F.lit(_WORD_PATTERN),
        0,
    )
    token_words = materialize(
        token_counts.select("*", F.posexplode(words).alias("position", "word"))
    )
    analyses = analyse_words(
        materialize(token_words.groupBy("word").agg(F.sum("count").alias("count"))),
        dictionary,
    )
    ordered_nouns = F.sort_array(F.collect_list(F.struct("position", "nouns")))
    noun_lookup = (
        token_words.join(analyses, "word")
        .groupBy("token")
        .agg(F.flatten(ordered_nouns["nouns"]).alias("meaning"))
    )
    translated = translate_tokens(articles, tokenize("summary"), noun_lookup, "nouns")
    return translated.withColumn("summary", join_tokens("nouns")).select(
        articles.columns
    )


def analyse_words(words: DataFrame, dictionary: NounDictionary) -> DataFrame:
    """Extract the ``nouns`` of each distinct ``word``. The input must include its corpus ``count``."""
    particles = learn_particles(words, dictionary)
    keyed_words = materialize(
        _with_noun_boundaries(words.withColumn("key", fingerprint("word")), particles)
    )
    dictionary_nouns = dictionary.nouns.withColumn("cost", F.lit(_LISTED_COST))
    learnt_nouns = _find_inflected_stems(keyed_words).withColumn(
        "cost", F.lit(_LEARNT_COST)
    )
    nouns = materialize(
        dictionary_nouns.unionByName(learnt_nouns)
        .groupBy("noun")
        .agg(F.min("cost").alias("cost"))
    )

    substrings_by_length = keyed_words.select(
        "key",
        F.explode(
            substrings(F.col("word"), distinct_word_lengths(nouns, "noun"))
        ).alias("pieces"),
    )
    candidates = substrings_by_length.select(
        "key", F.posexplode("pieces").alias("start", "noun")
    )
    span = F.struct("start", (F.col("start") + F.length("noun")).alias("end"), "cost")
    spans = (
        join_lookup(candidates, nouns, ["noun"])
        .groupBy("key")
        .agg(F.collect_list(span).alias("spans"))
    )
    annotation_columns = {
        "spans": F.coalesce("spans", F.array()),
        "ending": F.right("word", F.lit(_PREDICATE_LENGTH)),
    }
    annotated_words = materialize(
        keyed_words.join(spans, "key", "left").withColumns(annotation_columns)
    )
    predicates = _learn_predicates(annotated_words, particles).withColumn(
        "like_predicate", F.lit(True)
    )
    flagged_words = join_lookup(annotated_words, predicates, ["ending"], "left").fillna(
        {"like_predicate": False}
    )

    @F.pandas_udf("array<string>")
    def extract_nouns(
        word: pd.Series, spans: pd.Series, stops: pd.Series, like_predicate: pd.Series
    ) -> pd.Series:
        return pd.Series(map(segment, word, spans, stops, like_predicate))

    return flagged_words.select(
        "word", extract_nouns("word", "spans", "stops", "like_predicate").alias("nouns")
    )


def learn_particles(words: DataFrame, dictionary: NounDictionary) -> DataFrame:
    """Return each ``ending`` that follows a minimum share of the dictionary nouns found in the corpus."""
    stem = F.get("nouns", 0)
    ending = F.substr("word", F.length(stem) + 1)
    matched = dictionary.with_nouns(words, "word")
    stem_endings = materialize(
        matched.select(stem.alias("stem"), ending.alias("ending")).dropna()
    )
    min_support = max(
        _MIN_SUPPORT,
        _MIN_PARTICLE_SHARE * stem_endings.select("stem").distinct().count(),
    )
    return materialize(
        _find_frequent_endings(stem_endings.where("ending != ''"), min_support)
    )


def _with_noun_boundaries(words: DataFrame, particles: DataFrame) -> DataFrame:
    """Add ``stops``, the offsets where the last noun may end: at the end of the word or before a final particle."""
    particle_lengths = F.lit(distinct_word_lengths(particles, "ending")).cast(
        "array<int>"
    )
    word_length = F.length("word")
    suffix_lengths = words.withColumn(
        "tail",
        F.explode(F.filter(particle_lengths, lambda length: length <= word_length)),
    )
    endings = suffix_lengths.select(
        "key",
        (word_length - F.col("tail")).alias("stop"),
        F.right("word", "tail").alias("ending"),
    )
    boundaries = (
        join_lookup(endings, particles, ["ending"])
        .groupBy("key")
        .agg(F.collect_list("stop").alias("stops"))
    )
    return words.join(boundaries, "key", "left").withColumn(
        "stops", F.array_append(F.coalesce("stops", F.array()), word_length)
    )


def _find_inflected_stems(words: DataFrame) -> DataFrame:
    stems = words.select(
        F.explode(F.transform("stops", lambda stop: F.left("word", stop))).alias("noun")
    )
    return (
        stems.where(F.length("noun") > 1)
        .groupBy("noun")
        .count()
        .where("count > 1")
        .select("noun")
    )


def _learn_predicates(annotated_words: DataFrame, particles: DataFrame) -> DataFrame:
    recurring = annotated_words.where(
        (F.col("count") > 1) & (F.length("word") > _PREDICATE_LENGTH)
    )
    unmatched = recurring.where(~F.arrays_overlap("spans.end", "stops"))
    return _find_frequent_endings(unmatched, _MIN_SUPPORT).join(
        particles, "ending", "left_anti"
    )


def _find_frequent_endings(df: DataFrame, min_support: float) -> DataFrame:
    return (
        df.groupBy("ending")
        .count()
        .where(F.col("count") >= min_support)
        .select("ending")
    )


def _normalise_unicode(text_column: str) -> Column:
    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return to_nfc(text_column)


def segment(
    word: str, spans: list[dict], stops: list[int], like_predicate: bool
) -> list[str]:
    """Return the minimum-cost segmentation of a word into nouns, ending at one of its ``stops``.

    ``spans`` are the known nouns inside the word, each with ``start``, ``end`` and ``cost``.
    For a predicate, only the stem is returned, and only if it is in the dictionary.
    """
    span_costs = defaultdict(dict)
    for span in spans:
        span_costs[span["end"]][span["start"]] = span["cost"]
    if like_predicate and not any(span_costs[stop] for stop in stops):
        stem = word[:-_PREDICATE_LENGTH]
        return [stem] if span_costs[len(stem)].get(0) == _LISTED_COST else []

    # best[end] holds the minimum cost of segmenting word[:end] and the start of its last noun. An unknown
    # noun has at least two letters and a cost linear in length, so only its best start so far is tracked.
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(word) + 1):
        unknown_candidate = (
            best_unknown[0] + _GUESS_COST + _GUESS_COST_PER_LETTER * end,
            best_unknown[1],
        )
        best.append(
            min(
                [
                    unknown_candidate,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in span_costs[end].items()
                    ),
                ]
            )
        )
        best_unknown = min(
            best_unknown,
            (best[end - 1][0] - _GUESS_COST_PER_LETTER * (end - 1), end - 1),
        )

    cost, end = min(
        (best[stop][0] + _PARTICLE_COST * (stop < len(word)), stop) for stop in stops
    )
    nouns = []
    while end and cost < math.inf:
        nouns.append(word[best[end][1] : end])
        end = best[end][1]
    return nouns[::-1]

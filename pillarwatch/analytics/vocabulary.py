"""Analytics for maintaining the lexicon and noun dictionary: coverage, missing terms and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarwatch.functions.text import prefixes, tokenize, windows
from pillarwatch.operators.cleaning import dated, tokenized, with_summary
from pillarwatch.operators.features import element_counts
from pillarwatch.operators.joins import (
    join_lookup,
    choose_lookup_joiner,
    measure_size_bytes,
)
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.ranking import top_per_group
from pillarwatch.operators.scores import sum_columns
from pillarwatch.schemas import HIT_COLUMN_BY_PILLAR, PILLARS
from pillarwatch.sources.scratch import checkpoint, materialize, replace_materialized


def compute_lexicon_coverage(
    articles: DataFrame, lexicon: Lexicon, dictionary: NounDictionary
) -> DataFrame:
    """Return each lexicon term's usage counts, pillar count and whether it is in the noun dictionary."""
    article_terms = lexicon.with_terms(tokenized(articles, "corp")).select(
        "corp", "terms"
    )
    usage = (
        element_counts(article_terms, "terms", "term")
        .groupBy("term", "corp")
        .agg(F.sum("repeats").alias("occurrences"), F.count("*").alias("articles"))
        .groupBy("term")
        .agg(*sum_columns("occurrences", "articles"), F.count("*").alias("companies"))
    )
    dictionary_terms = dictionary.nouns.select(
        F.col("noun").alias("term"), F.lit(True).alias("in_dictionary")
    )
    pillar_count = F.count("*").over(Window.partitionBy("term")).cast("int")
    return (
        lexicon.entries.withColumn("pillars", pillar_count)
        .join(dictionary_terms, "term", "left")
        .join(usage, "term", "left")
        .fillna(False)
        .fillna(0)
        .select(
            "pillar",
            "term",
            "pillars",
            "in_dictionary",
            "occurrences",
            "articles",
            "companies",
        )
    )


def find_candidate_terms(
    articles: DataFrame,
    lexicon: Lexicon,
    top_n: int = 50,
    min_hits: int = 2,
    smoothing: int = 20,
) -> DataFrame:
    """Return the ``top_n`` non-lexicon tokens for each pillar, ranked by ``affinity``.

    ``affinity`` is the fraction of a token's articles that have at least ``min_hits`` hits for the pillar.
    ``smoothing`` is added to the denominator so that rare tokens do not rank highly by chance.
    """
    article_hits = lexicon.with_hits(tokenized(with_summary(articles)))
    article_tokens = article_hits.select(
        *HIT_COLUMN_BY_PILLAR.values(),
        F.explode_outer(F.array_distinct("tokens")).alias("token"),
    )
    pillar_aggs = [
        F.count_if(F.col(HIT_COLUMN_BY_PILLAR[pillar]) >= min_hits).alias(pillar)
        for pillar in PILLARS
    ]
    candidates = (
        article_tokens.dropna(subset="token")
        .groupBy("token")
        .agg(F.count("*").alias("articles"), *pillar_aggs)
        .join(lexicon.terms.withColumnRenamed("term", "token"), "token", "left_anti")
        .unpivot(["token", "articles"], list(PILLARS), "pillar", "together")
        .where("together > 0")
        .withColumn("affinity", F.col("together") / (F.col("articles") + smoothing))
    )
    top_candidates = top_per_group(
        candidates, ["pillar"], [F.desc("affinity"), "token"], top_n, "candidate_rank"
    )
    return top_candidates.select(
        "pillar", "candidate_rank", "token", "articles", "together", "affinity"
    )


def compute_term_cooccurrence(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the article count and ``lift`` for each pair of co-occurring terms.

    Pairs are generated per row from an article's distinct lexicon terms, and the counts are aggregated
    map-side. Shuffle size is therefore bounded by the lexicon rather than the corpus.
    """
    distinct_terms = F.sort_array(F.array_distinct("terms")).alias("held")
    remaining_terms = F.slice("held", F.col("position") + 1, F.size("held"))
    # Self-pairs give each term's document frequency. Counting only the first pair of each
    # article (a null pair if it has no terms) gives the corpus size.
    is_first_pair = (F.zeroifnull("position") == 0) & (F.zeroifnull("offset") == 0)
    pair_counts = checkpoint(
        lexicon.with_terms(tokenized(with_summary(articles)))
        .select(distinct_terms)
        .select("held", F.posexplode_outer("held").alias("position", "term_a"))
        .select(
            "term_a",
            "position",
            F.posexplode_outer(remaining_terms).alias("offset", "term_b"),
        )
        .groupBy("term_a", "term_b")
        .agg(
            F.count("*").alias("together"), F.count_if(is_first_pair).alias("articles")
        )
    )
    corpus_size = pair_counts.agg(F.sum("articles")).scalar()
    doc_frequencies = pair_counts.where("term_a = term_b")
    lift = corpus_size / F.col("with_a") * F.col("together") / F.col("with_b")
    return (
        pair_counts.where("term_a < term_b")
        .join(
            doc_frequencies.select("term_a", F.col("together").alias("with_a")),
            "term_a",
        )
        .join(
            doc_frequencies.select("term_b", F.col("together").alias("with_b")),
            "term_b",
        )
        .select("term_a", "term_b", "together", lift.alias("lift"))
    )


def compute_yearly_term_trends(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each term's yearly frequency per million tokens and its year-over-year growth ratio."""
    article_terms = lexicon.with_terms(tokenized(dated(articles), "year"))
    counts = checkpoint(
        article_terms.select("year", F.size("tokens").alias("length"), "terms")
        .select("year", "length", F.posexplode_outer("terms").alias("position", "term"))
        .groupBy("year", "term")
        .agg(
            F.count("term").alias("occurrences"),
            F.sum(F.when(F.zeroifnull("position") == 0, F.col("length"))).alias(
                "year_tokens"
            ),
        )
    )
    # Years have four digits, so the collected array is small enough to explode for every term.
    yearly_totals = (
        counts.groupBy("year").agg(*sum_columns("year_tokens")).where("year_tokens > 0")
    )
    years = yearly_totals.agg(F.collect_list(F.struct("year", "year_tokens"))).scalar()
    previous_year_window = (
        Window.partitionBy("term").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        lexicon.terms.withColumn("years", years)
        .select("term", F.inline("years"))
        .join(counts.drop("year_tokens"), ["term", "year"], "left")
        .fillna(0)
        .withColumn("per_million", F.col("occurrences") * 1e6 / F.col("year_tokens"))
        .withColumn(
            "growth",
            F.try_divide(
                "per_million", F.max("per_million").over(previous_year_window)
            ),
        )
        .drop("year_tokens")
    )


def find_out_of_vocabulary_words(
    articles: DataFrame, dictionary: NounDictionary, lexicon: Lexicon
) -> DataFrame:
    """Return raw summary words that yield no noun; ``holds_term`` flags those containing a lexicon term."""
    word_counts = (
        element_counts(tokenized(with_summary(articles)), "tokens", "word")
        .dropna(subset="word")
        .groupBy("word")
        .agg(F.sum("repeats").alias("occurrences"), F.count("*").alias("articles"))
    )
    oov_words = dictionary.with_nouns(word_counts, "word").where(F.size("nouns") == 0)
    max_length = lexicon.terms.agg(F.max(F.length("term"))).first()[0] or 0
    substrings = F.flatten(
        F.transform(
            windows("word", max_length), lambda window: prefixes(window, max_length)
        )
    )
    word_terms = lexicon.with_terms(oov_words.withColumn("tokens", substrings))
    return word_terms.select(
        "word", "occurrences", "articles", (F.size("terms") > 0).alias("holds_term")
    )


def compute_neighbour_weights(articles: DataFrame, max_distance: int = 1) -> DataFrame:
    """Count, as ``weight``, how often each ``token`` occurs within ``max_distance`` of a different ``neighbour``.

    Every pair is returned in both directions.
    """
    following_token = F.explode(
        F.slice("tokens", F.col("position") + 2, max_distance)
    ).alias("second")
    symmetric_edges = F.array(
        F.struct("token", "neighbour"),
        F.expr("struct(neighbour AS token, token AS neighbour)"),
    )
    return (
        articles.select(tokenize("summary").alias("tokens"))
        .select("tokens", F.posexplode_outer("tokens").alias("position", "first"))
        .select("first", following_token)
        .where(F.col("first") != F.col("second"))
        .groupBy(
            F.least("first", "second").alias("token"),
            F.greatest("first", "second").alias("neighbour"),
        )
        .agg(F.count("*").alias("weight"))
        .select(F.inline(symmetric_edges), "weight")
    )


def propagate_pillars(
    articles: DataFrame, lexicon: Lexicon, iterations: int = 8, decay: float = 0.85
) -> DataFrame:
    """Score non-lexicon tokens for each pillar by label propagation over the token adjacency graph.

    Lexicon terms are seeds, fixed at 1 for their pillars. Each iteration sets every other token's score to
    ``decay`` times the weighted mean of its neighbours' scores. The seed contribution is constant, so it is
    aggregated once and only the edges between non-lexicon tokens are joined again.
    """
    if iterations < 1:
        raise ValueError("propagation needs at least one iteration")
    score_cols = {
        HIT_COLUMN_BY_PILLAR[pillar]: f"{pillar.lower()}_score" for pillar in PILLARS
    }
    terms = lexicon.memberships()
    candidate_edges = join_lookup(
        compute_neighbour_weights(articles),
        terms.selectExpr("term AS token"),
        ["token"],
        "left_anti",
    )
    edges = materialize(
        join_lookup(
            candidate_edges,
            terms.withColumnRenamed("term", "neighbour"),
            ["neighbour"],
            "left",
        )
    )

    weighted = [
        (F.col("weight") * F.zeroifnull(hit)).cast("double").alias(name)
        for hit, name in score_cols.items()
    ]
    contributions = edges.select("token", F.col("weight").alias("degree"), *weighted)
    seed_totals = materialize(
        contributions.groupBy("token").agg(*sum_columns("degree", *score_cols.values()))
    )
    score_exprs = {
        name: decay * F.col(name) / F.col("degree") for name in score_cols.values()
    }

    non_seed_edges = edges.where(F.col(HIT_COLUMN_BY_PILLAR["E"]).isNull()).select(
        "token", "neighbour", "weight"
    )
    join_scores = choose_lookup_joiner(
        non_seed_edges, ["neighbour"], measure_size_bytes(seed_totals)
    )
    scores = seed_totals.withColumns(score_exprs)
    for _ in range(iterations - 1):
        propagated = join_scores(scores.withColumnRenamed("token", "neighbour")).select(
            "token",
            *(
                (F.col("weight") * F.col(name)).alias(name)
                for name in score_cols.values()
            ),
        )
        contributions = seed_totals.unionByName(propagated, allowMissingColumns=True)
        totals = contributions.groupBy("token").agg(
            *sum_columns("degree", *score_cols.values())
        )
        scores = replace_materialized(scores, totals.withColumns(score_exprs))
    return scores

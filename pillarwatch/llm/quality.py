"""An interpretable text quality classifier based on a small set of weighted rules.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path in a forest of
shallow trees is a candidate rule over text statistics. Lasso logistic regression selects a few of them,
which are compiled into a single column expression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pillarwatch.llm.batches import list_values, numbers
from pillarwatch.llm.corpus import get_document_texts, deduplicate_by_id
from pillarwatch.llm.lasso import fit_lasso
from pillarwatch.llm.text_statistics import (
    STATISTICS,
    statistics_struct,
    text_statistics,
)
from pillarwatch.operators.joins import join_lookup
from pillarwatch.settings import session_options
from pillarwatch.sources.scratch import discard, materialize, new_scratch_path

# Whole-stage codegen fuses a forest's hundreds of rules into one method, which can be too large for the JVM to compile.
_NO_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}


class Condition(NamedTuple):
    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the columns of :func:`text_statistics`."""
        terms = [
            f"IF({rule_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def rule_sql(rule: Rule) -> str:
    """Render a rule as a SQL predicate."""
    return " AND ".join(
        f"{statistic} {comparison} {bound!r}D" for statistic, comparison, bound in rule
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    num_trees: int = 32,
    max_depth: int = 4,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Train a rule ensemble on ``labels`` with columns ``(doc_id, quality)``, where 1 is good and 0 is bad.

    Samples at most ``sample_rows`` labelled documents by a hash of their ids. Other label values, nulls
    and labels without a matching document are ignored. If either class is missing from the sample, the
    model has no rules and predicts the smoothed fraction of good labels for every text.
    """
    texts = get_document_texts(docs)
    valid_labels = (
        deduplicate_by_id(labels, "doc_id", "quality")
        .where("quality IN (0, 1)")
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    features = text_statistics(join_lookup(texts, sampled_labels, ["doc_id"])).join(
        sampled_labels, "doc_id"
    )
    # Write a single sorted file so that the model does not depend on how the corpus is partitioned.
    sample = materialize(features.repartition(1).sortWithinPartitions("doc_id"))

    num_good, num_bad = sample.agg(
        *(F.count_if(F.col("quality") == label) for label in (1, 0))
    ).first()
    rules = (
        _extract_forest_rules(sample, num_trees, max_depth)
        if num_good and num_bad
        else []
    )
    model = (
        _fit_lasso(sample, rules, penalty)
        if rules
        else RuleEnsemble(math.log((num_good + 1) / (num_bad + 1)), {})
    )
    discard(sampled_labels, sample)
    return model


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``(doc_id, score)`` with the probability that each full text is good. Null text is treated as empty."""
    return text_statistics(get_document_texts(docs)).select(
        "doc_id", model.probability().alias("score")
    )


def remove_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Filter ``docs`` to the rows whose text scores at least ``min_score``, in one scan with no shuffle."""
    with_stats = docs.select(
        F.struct("*").alias("row"), statistics_struct(F.col("text")).alias("statistics")
    )
    return (
        with_stats.select("row", "statistics.*")
        .where(model.probability() >= min_score)
        .select("row.*")
    )


def _extract_forest_rules(
    sample: DataFrame, num_trees: int, max_depth: int
) -> list[Rule]:
    """Train a random forest and return the distinct rules formed by its root-to-node paths."""
    forest = RandomForestClassifier(
        labelCol="quality", numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=0
    )
    model_path = new_scratch_path(sample.sparkSession, "forest")
    forest.fit(
        sample.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    ).write().save(model_path)
    node_data = sample.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in node_data.collect()}

    def iter_subtree_rules(
        node: Row, bounds: dict[tuple[str, str], float]
    ) -> Iterator[Rule]:
        for comparison, child_id in (("<=", node.leftChild), (">", node.rightChild)):
            if child_id >= 0:
                (bound,) = node.split.leftCategoriesOrThreshold
                child_bounds = bounds | {
                    (STATISTICS[node.split.featureIndex], comparison): bound
                }
                yield tuple(
                    sorted(
                        Condition(*key, value) for key, value in child_bounds.items()
                    )
                )
                yield from iter_subtree_rules(
                    nodes[node.treeID, child_id], child_bounds
                )

    return sorted(
        {
            rule
            for tree_id in range(num_trees)
            for rule in iter_subtree_rules(nodes[tree_id, 0], {})
        }
    )


def _fit_lasso(sample: DataFrame, rules: list[Rule], penalty: float) -> RuleEnsemble:
    """Fit the rule weights on the sample, aggregated by label and combination of matching rules."""
    rule_matches = F.expr(f"array({', '.join(map(rule_sql, rules))})")
    with session_options(sample.sparkSession, _NO_CODEGEN_CONF):
        pattern_counts = (
            sample.groupBy("quality", rule_matches.alias("holds")).count().toArrow()
        )
    features = list_values(pattern_counts["holds"]).reshape(
        len(pattern_counts), len(rules)
    )
    labels, counts = numbers(pattern_counts, "quality", "count")
    order = np.lexsort([labels, *np.packbits(features, axis=1).T])
    intercept, weights = fit_lasso(
        features[order], labels[order], counts[order], penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )

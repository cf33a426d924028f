"""An interpretable quality classifier: a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and the path to each node becomes a conjunctive rule.
Lasso logistic regression selects a few of those rules. The model is applied as a column expression.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm.corpus import materialize
from groundstop.llm.labelled import (
    MAX_TRAINING_ROWS,
    read_classifier,
    sample_training_data,
)
from groundstop.llm.text_statistics import STATISTICS, compute_text_statistics
from groundstop.sources import storage

_BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of (statistic, operator, threshold) conditions."""

    conditions: tuple[tuple[str, str, float], ...]

    def holds(self) -> Column:
        predicates = (
            _COMPARISONS[op](F.col(name), value) for name, op, value in self.conditions
        )
        return reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {op} {value!r}" for name, op, value in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as `intercept` plus the weights of matching rules."""

    intercept: float
    weighted_rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self) -> Column:
        """Return the score as an expression over the columns from `compute_text_statistics`."""
        terms = (
            rule.holds().cast("double") * weight for rule, weight in self.weighted_rules
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON so that later batches of a corpus are scored consistently."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        fields = read_classifier(spark, path)
        weighted_rules = (
            (Rule(tuple(map(tuple, rule["conditions"]))), weight)
            for rule, weight in fields["weighted_rules"]
        )
        return cls(fields["intercept"], tuple(weighted_rules))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 20,
    max_depth: int = 3,
    lasso: float = 0.002,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to `max_rows` documents with `labels` (doc_id, label; 1 is good).

    If the sample lacks either class, return an intercept-only model that predicts the smoothed
    positive rate.
    """
    stats = compute_text_statistics(
        sample_training_data(docs, labels, max_rows), "label"
    )
    # The random forest samples per partition, so a single sorted partition makes it reproducible.
    sample = materialize(stats.repartition(1).sortWithinPartitions("doc_id")).coalesce(
        1
    )
    n_positive, n_negative = sample.agg(
        *(F.count_if(F.col("label") == v) for v in (1, 0))
    ).first()
    baseline_model = RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)))
    if not n_positive or not n_negative:
        return baseline_model

    def assemble_features(*columns: Column | str) -> DataFrame:
        return sample.select(
            "label", array_to_vector(F.array(*columns)).alias("features")
        )

    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=256, seed=seed
    )
    rules = extract_path_rules(forest.fit(assemble_features(*STATISTICS)).toDebugString)
    if not rules:
        return baseline_model
    regression = LogisticRegression(
        regParam=lasso, elasticNetParam=1.0, maxIter=60, tol=1e-5
    )
    model = regression.fit(
        assemble_features(*(rule.holds().cast("double") for rule in rules))
    )
    weighted_rules = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, tuple(pair for pair in weighted_rules if pair[1])
    )


def extract_path_rules(debug_string: str) -> list[Rule]:
    """Parse an MLlib tree model's debug string into distinct root-to-node rules."""
    rules, path = set(), {}
    for indent, feature, op, value in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = (STATISTICS[int(feature)], op, float(value))
        # For the same statistic and operator, the deeper split has the tighter bound.
        tightest_bounds = {condition[:2]: condition for condition in path.values()}
        rules.add(Rule(tuple(sorted(tightest_bounds.values()))))
    return sorted(rules)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's `doc_id`, statistics and `score` in [0, 1]. Null text counts as empty."""
    return compute_text_statistics(docs).withColumn("score", model.probability())

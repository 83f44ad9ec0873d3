"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root to a node becomes a rule, a conjunction of limits on statistics, and a
logistic regression with a lasso penalty weighs the rules and drops most of
them.  What remains is an ordinary Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import written

#: A limit is (statistic, whether it lies at or below, threshold); a rule is a set of limits.
Rule = frozenset


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text; all are 0 for a null or empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words, lines = F.split(F.trim(text), r"\s+"), F.split(text, "\n")
    letters = F.greatest(F.length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return {
        "n_words": F.when(F.length(text) > 0, F.size(words)).otherwise(0),
        "letters_per_word": F.length(text) / n_words,
        "distinct_words": F.when(F.length(text) > 0, F.size(F.array_distinct(words)) / n_words).otherwise(0),
        "distinct_lines": F.when(F.length(text) > 0, F.size(F.array_distinct(lines)) / F.size(lines)).otherwise(0),
        "words_per_line": F.when(F.length(text) > 0, F.size(words) / F.size(lines)).otherwise(0),
        "upper_case": count(r"\p{Lu}") / letters,
        "digits": count("[0-9]") / letters,
        "symbols": count(r"[^\p{L}\p{N}\s.,;:!?'\"()-]") / letters,
        "sentence_ends": count(r"[.!?](?=\s|$)") / n_words,
        "doubled_signs": count(r"([^\p{L}\p{N}\s])\1") / n_words,
        "links": count("https?://|www[.]") / n_words,
    }


@dataclass
class RuleEnsemble:
    """Weighted rules over statistics columns; ``score`` is the chance of label 1."""

    rules: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        """The compiled rules, over columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.when(rule_column(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def rule_column(rule: Rule) -> Column:
    """The rule as a boolean column."""
    met = F.lit(True)
    for statistic, below, limit in sorted(rule):
        value = F.col(statistic)
        met = met & (value <= limit if below else value > limit)
    return met


def tree_rules(tree, names: list[str]) -> set[Rule]:
    """Every path from the root of a fitted Spark tree to a node below it."""
    found: set[Rule] = set()

    def descend(node, path: dict) -> None:
        if path:
            found.add(frozenset((name, below, limit) for (name, below), limit in path.items()))
        if node.subtreeDepth():
            split = node.split()
            name, limit = names[split.featureIndex()], float(split.threshold())
            closer = lambda below, pick: path | {(name, below): pick(limit, path.get((name, below), limit))}
            descend(node.leftChild(), closer(True, min))
            descend(node.rightChild(), closer(False, max))

    descend(tree._call_java("rootNode"), {})
    return found


def fit_rules(examples: DataFrame, label_col: str, statistics: list[str], trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 11) -> RuleEnsemble:
    """Fits the ensemble on all rows of ``examples`` with a label 0 or 1.

    Without rows of both labels there are no rules, and every text scores the
    share of label 1 (a half if there are no rows at all).
    """
    data = examples.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"), *[F.col(s).cast("double").alias(s) for s in statistics])
    rows, ones = data.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < rows:
        return RuleEnsemble({}, math.log((ones + 1) / (rows - ones + 1)))
    data = VectorAssembler(inputCols=statistics, outputCol="features").transform(data).select("label", "features", *statistics)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5).fit(data)
    rules = sorted(set().union(*(tree_rules(tree, statistics) for tree in forest.trees)), key=sorted)
    if not rules:
        return RuleEnsemble({}, math.log(ones / (rows - ones)))
    met = data.select("label", *[rule_column(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("label", "features")
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False).fit(met)
    weights = dict(zip(rules, map(float, lasso.coefficients)))
    return RuleEnsemble({r: w for r, w in weights.items() if w}, float(lasso.intercept))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score of every row of ``docs``: ``id_col``, ``score`` (0 to 1, higher is
    better text) and the statistics it rests on.

    The ensemble learns from the rows of ``labels`` that ``learn_from`` keeps;
    rows with a null label or id teach nothing.  Scores depend on the text
    alone, so equal texts get equal scores.  A null text is an empty one.
    """
    statistics = text_statistics(F.col(text_col))
    measured = written(docs.select(F.col(id_col).alias("_id"), *[c.cast("double").alias(n) for n, c in statistics.items()]),
                       "text-statistics")
    taught = labels.where(learn_from).select(F.col(id_col).alias("_labelled"), F.col(label_col).alias("_label"))
    ensemble = fit_rules(measured.join(taught, F.col("_id") == F.col("_labelled")), "_label", list(statistics))
    return measured.select(F.col("_id").alias(id_col), ensemble.score().alias("score"), *text_statistics(F.lit("")))


def good_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "quality", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, unchanged.

    The ensemble learns from all ``labels``.  Equal texts share one fate, and
    rows with a null id are judged by their text like any other.
    """
    columns = text_statistics(F.col(text_col))
    # Behind a generator the statistics are computed once.  The texts are written beside them
    # and filtered from there, so that only ids and statistics ever meet the labels.
    once = F.inline(F.array(F.struct(*[c.cast("double").alias(n) for n, c in columns.items()])))
    measured = written(docs.select(F.struct("*").alias("_document"), once), "measured-texts")
    taught = labels.select(F.col(id_col).alias("_labelled"), F.col(label_col).alias("_label"))
    examples = measured.select(F.col("_document")[id_col].alias("_id"), *columns).join(taught, F.col("_id") == F.col("_labelled"))
    # The fit reads its examples many times, so they get a narrow table of their own.
    ensemble = fit_rules(written(examples.drop("_id", "_labelled"), "quality-examples"), "_label", list(columns))
    return measured.where(ensemble.score() >= least).select("_document.*")

"""Toxicity by nearest labelled examples, with evidence.

Texts are compared by the exact cosine of their weighted term vectors over all
terms of the examples.  A term's TF-IDF weight is multiplied by how much the
term depends on the label; without that, long texts lie near those of the same
subject, whatever their label.  The examples form an inverted index; terms that many of
them share are held as dense rows.  The neighbours vote by closeness, and the
labelled examples themselves show how often a given vote is right, which turns
it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.staging import written

QUERIES_AT_ONCE = 64
#: Terms in more than this share of the examples are held as dense rows.
DENSE_SHARE = 1 / 8
WORD = re.compile(r"\w+")


def text_terms(text: str | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of a whole text in lower case, their hashes and their counts."""
    found = Counter(WORD.findall((text or "").lower()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)).view(np.int64)
    return list(found), hashes, np.fromiter(found.values(), np.int64, len(found))


def places_of(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ``vocabulary``, or -1."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def label_dependence(terms: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """How much each of ``size`` terms depends on the label: 0.1 plus its chi-squared.

    Of near copies only one counts, so that the rare words of a much copied
    text don't pass for telling ones; texts are taken for copies if the three
    smallest hashes of their terms agree.
    """
    single = {(*np.sort(t.astype(np.int64) * 2654435761 % 2**32)[:3].tolist(), label): i for i, (t, label) in enumerate(zip(terms, labels))}
    rows, ones = len(single), sum(labels[i] for i in single.values())
    if not 0 < ones < rows:
        return np.ones(size)
    n, k = np.zeros(size), np.zeros(size)
    for i in single.values():
        n[terms[i]] += 1
        k[terms[i]] += labels[i]
    share = ones / rows
    expected = np.maximum(n, 1) * share * (1 - share) * (1 - n / (rows + 1))
    return 0.1 + (k - n * share) ** 2 / expected


def document_frequencies(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """In how many rows of ``docs`` each term of ``vocabulary`` occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        rows = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for text in batch["text"]:
                at = places_of(text_terms(text)[1], shared.value)
                rows[at[at >= 0]] += 1
        found = np.flatnonzero(rows)
        for part in np.array_split(found, len(found) // 10_000 + 1):
            yield pd.DataFrame({"term": part, "n": rows[part]})

    counted = (docs.select(F.col(text_col).cast("string").alias("text")).mapInPandas(run, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    found = np.zeros(len(vocabulary))
    found[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return found


def unit_vector(terms: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a text's terms, of length 1."""
    weights = (1 + np.log(counts)) * weight[terms]
    return weights / np.linalg.norm(weights)


@dataclass
class ExampleIndex:
    """Labelled examples as postings: per term the examples that hold it, with its weight in each."""

    vocabulary: np.ndarray
    weight: np.ndarray                   # weight of each term, beside its count in a text
    ids: np.ndarray
    labels: np.ndarray
    starts: np.ndarray                   # first posting of each term, and the end of the last
    examples: np.ndarray
    weights: np.ndarray
    dense_row: np.ndarray                # row of a common term in ``dense``, or -1
    dense: np.ndarray
    without_terms: float                 # share of label 1 among examples that hold no term

    @classmethod
    def build(cls, examples: pd.DataFrame, vocabulary: np.ndarray, weight: np.ndarray) -> ExampleIndex:
        """``examples`` has ``id``, ``label``, and the places and ``counts`` of its ``terms``."""
        bare = examples["terms"].map(len) == 0
        share = (examples["label"][bare].sum() + examples["label"].mean()) / (bare.sum() + 1) if len(examples) else 0.5
        held = examples[~bare]
        terms = np.concatenate([*held["terms"], np.zeros(0)]).astype(np.int64)
        weights = np.concatenate([*(unit_vector(t, n, weight) for t, n in zip(held["terms"], held["counts"])), np.zeros(0)])
        holders = np.repeat(np.arange(len(held)), held["terms"].map(len).to_numpy(int))
        common = np.flatnonzero(np.bincount(terms, minlength=len(weight)) > DENSE_SHARE * len(held))
        dense_row = np.full(len(weight), -1)
        dense_row[common] = np.arange(len(common))
        dense = np.zeros((len(common), len(held)))
        often = dense_row[terms] >= 0
        dense[dense_row[terms[often]], holders[often]] = weights[often]
        terms, holders, weights = terms[~often], holders[~often], weights[~often]
        order = np.argsort(terms, kind="stable")
        return cls(vocabulary, weight, held["id"].to_numpy(), held["label"].to_numpy(float),
                   np.searchsorted(terms[order], np.arange(len(weight) + 1)), holders[order], weights[order],
                   dense_row, dense, float(share))

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the ``k`` nearest examples that share a term with
        each query (its terms and their unit weights), nearest first, ties to the earlier place."""
        common = np.zeros((len(queries), len(self.dense)))
        for row, (terms, weights) in zip(common, queries):
            often = self.dense_row[terms] >= 0
            row[self.dense_row[terms[often]]] = weights[often]
        found = []
        for (terms, weights), cosines in zip(queries, common @ self.dense):
            rare = self.dense_row[terms] < 0
            first, last = self.starts[terms[rare]], self.starts[terms[rare] + 1]
            count = last - first
            at = np.repeat(last - np.cumsum(count), count) + np.arange(count.sum())
            cosines += np.bincount(self.examples[at], np.repeat(weights[rare], count) * self.weights[at], len(cosines))
            least = np.partition(cosines, -k)[-k] - 1e-11 if len(cosines) > k else 0.0
            near = np.flatnonzero((cosines >= least) & (cosines > 0))
            cosine = np.round(cosines[near], 12)
            best = np.argsort(-cosine, kind="stable")[:k]
            found.append((near[best], cosine[best]))
        return found


def example_index(docs: DataFrame, drawn: DataFrame, id_col: str, text_col: str) -> ExampleIndex:
    """Index of the texts of ``docs`` that ``drawn`` labels, over all their terms."""
    def run(batches):
        for batch in batches:
            found = [text_terms(text)[1:] for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "hashes": [h for h, _ in found],
                                "counts": [n for _, n in found]})

    # ``drawn`` is bounded by the number of examples asked for.
    labelled = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                .join(F.broadcast(drawn), F.col("id") == F.col("_labelled")).select("id", F.col("_label").alias("label"), "text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("label", T.IntegerType()),
                           T.StructField("hashes", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.LongType()))])
    examples = labelled.mapInPandas(run, schema).toPandas()
    hashes = examples.pop("hashes")
    # The order of equal ids must not depend on which task ends first.
    examples["mark"] = [xxhash.xxh64_intdigest(np.sort(h).tobytes()) for h in hashes]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.int64)])).astype(np.int64)
    examples["terms"] = pd.Series([places_of(h, vocabulary) for h in hashes], examples.index, dtype=object)
    examples = examples.sort_values(["id", "label", "mark"], ignore_index=True)
    idf = np.log((docs.count() + 1) / (document_frequencies(docs, text_col, vocabulary) + 0.5))
    telling = label_dependence(list(examples["terms"]), examples["label"].to_numpy(), len(vocabulary))
    return ExampleIndex.build(examples, vocabulary, idf * telling)


def calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve that turns votes into chances of label 1."""
    x = np.stack([votes, np.ones(len(votes))], axis=1)
    if not len(votes) or not 0 < labels.sum() < len(labels):
        return 4.0, -2.0
    curve = np.array([4.0, -2.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        # A slight pull to the start keeps the curve finite where votes part the labels.
        slope = x.T @ (labels - chance) - 0.01 * (curve - [4.0, -2.0])
        curve = curve + np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic", neighbours: int = 25,
                    max_examples: int = 5_000) -> DataFrame:
    """Score of every row of ``docs``: ``id_col``, ``score`` (0 to 1, the chance of
    label 1), ``examples`` (ids of the nearest labelled texts, nearest first)
    and ``matched`` (the terms that made them near: those with at least a tenth
    of the weight of the text's weightiest term).

    Examples are the rows of ``labels`` that ``learn_from`` keeps, with label 0
    or 1.  Of more than ``max_examples``, a random part of about that number
    serves, which bounds the index that all tasks hold.  Document frequencies
    come from all of ``docs``.  A text that shares no term with any example,
    such as a null or empty one, gets the share of label 1 among examples
    without terms.  Equal texts get equal scores; repeated rows stay.
    """
    taught = labels.where(learn_from).where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_labelled"), F.col(label_col).cast("int").alias("_label"))
    part = min(1.0, max_examples / max(1, taught.count()))
    drawn = written(taught.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 30)) <= int(part * (1 << 30))), "toxicity-labels")
    index = docs.sparkSession.sparkContext.broadcast(example_index(docs, drawn, id_col, text_col))

    def run(batches, others_only: bool = False):
        known = index.value
        for batch in batches:
            for at in range(0, len(batch), QUERIES_AT_ONCE):
                part = batch.iloc[at:at + QUERIES_AT_ONCE]
                vote, near, matched = np.full(len(part), np.nan), [[] for _ in part["id"]], [[] for _ in part["id"]]
                queries, rows = [], []
                for row, text in enumerate(part["text"]):
                    words, hashes, counts = text_terms(text)
                    places = places_of(hashes, known.vocabulary)
                    held = np.flatnonzero(places >= 0)
                    if len(held):
                        weights = unit_vector(places[held], counts[held], known.weight)
                        queries.append((places[held], weights))
                        rows.append(row)
                        matched[row] = [words[i] for i in held[weights >= weights.max() / 10]]
                found = known.nearest(queries, neighbours + others_only) if queries else []
                for row, (places, cosines) in zip(rows, found):
                    if others_only:
                        others = known.ids[places] != part["id"].iloc[row]
                        places, cosines = places[others][:neighbours], cosines[others][:neighbours]
                    vote[row] = (cosines @ known.labels[places] + known.labels.mean()) / (cosines.sum() + 1)
                    near[row] = known.ids[places].tolist()
                yield pd.DataFrame({"id": part["id"].to_numpy(), "vote": vote, "examples": near, "matched": matched})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("vote", T.DoubleType()),
                           T.StructField("examples", T.ArrayType(docs.schema[id_col].dataType)),
                           T.StructField("matched", T.ArrayType(T.StringType()))])
    tested = (texts.join(F.broadcast(drawn), F.col("id") == F.col("_labelled")).select("id", "text")
              .mapInPandas(lambda batches: run(batches, True), schema).select("id", "vote")
              .join(F.broadcast(drawn), F.col("id") == F.col("_labelled")).where("vote is not null").toPandas())
    slope, intercept = calibration(tested["vote"].to_numpy(), tested["_label"].to_numpy())
    chance = 1 / (1 + F.exp(-(F.col("vote") * slope + intercept)))
    return texts.mapInPandas(run, schema).select(
        F.col("id").alias(id_col), F.coalesce(chance, F.lit(index.value.without_terms)).alias("score"),
        "examples", "matched")

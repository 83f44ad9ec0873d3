"""Near duplicates by word n-grams: a Jaccard join along chosen paths.

Each text becomes the set of its word n-grams, and a MinHash signature stands
for the set: two sets agree in a coordinate with probability equal to their
Jaccard similarity.  A run of the join starts with all sets in one bucket and
splits buckets recursively.  Every bucket samples a few coordinates; sets with
the same value there go on together.  Similar sets share most coordinates, so
they stay together along at least one path, while others part.  Buckets that
are small, or that stop shrinking because their sets are alike, are compared
set by set with the exact similarity.  The join repeats with fresh samples
until the chance of missing a pair at the threshold is below the target.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.components import connected_components
from keyledger.llm.staging import written

COORDINATES = 64          # length of a signature
BRANCHES = 2              # coordinates sampled by each bucket
BUCKET = 256              # sets compared at once
DEPTH = 6                 # levels after which a bucket is compared as it is
WORDS_AT_ONCE = 1_000_000

_rng = np.random.default_rng(20240601)
_FACTORS = _rng.integers(0, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, COORDINATES, dtype=np.uint32)


class _WordHashes(dict):
    """64-bit hash of each word seen; emptied when it holds a million."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def ngram_sets(texts: list[str | None], size: int, hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit n-gram hashes of all texts, and where each text's begin.

    Words are lower-cased and parted by white space.  A text of fewer than
    ``size`` words has one n-gram, all its words; one without words has none.
    """
    parts, starts, counts, at = [], [], [], 0
    pad = np.zeros(size - 1, np.uint64)
    for text in texts:
        words = text.lower().split() if text else []
        starts.append(at)
        counts.append(max(1, len(words) - size + 1) if words else 0)
        if words:
            parts += [np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), pad]
            at += len(words) + size - 1
    if not parts:
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    flat = np.concatenate(parts)
    mixed = np.zeros(len(flat) - size + 1, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + flat[k:k + len(mixed)]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    counts = np.array(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    place = np.arange(len(owner)) - first[owner] + np.array(starts)[owner]
    keys = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (mixed[place] >> np.uint64(32)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(32))
    return keys.astype(np.uint32), bounds


def _slices(texts: list[str | None]):
    """Runs of texts of about a million words together."""
    start = letters = 0
    for i, text in enumerate(texts):
        letters += len(text or "")
        if letters > 6 * WORDS_AT_ONCE:
            yield start, i + 1
            start, letters = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _signatures(size: int):
    def run(batches):
        hashes = _WordHashes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _slices(texts):
                part = texts[start:end]
                grams, bounds = ngram_sets(part, size, hashes)
                filled = np.flatnonzero(np.diff(bounds))
                rows = np.zeros((len(filled), COORDINATES), np.uint32)
                if len(filled):
                    for k in range(COORDINATES):
                        rows[:, k] = np.minimum.reduceat(grams * _FACTORS[k] + _SHIFTS[k], bounds[filled])
                content = [hashlib.blake2b(grams[a:b].tobytes() if b > a else b"text:" + (text or "").encode(),
                                           digest_size=16).digest()
                           for text, a, b in zip(part, bounds, bounds[1:])]
                lengths = np.zeros(len(part) + 1, np.int32)
                lengths[filled + 1] = COORDINATES
                signature = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)),
                                                     pa.array(rows.view(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(content, pa.binary()), signature],
                    ["id", "content", "signature"])
    return run


def _sets(size: int):
    def run(batches):
        hashes = _WordHashes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _slices(texts):
                grams, bounds = ngram_sets(texts[start:end], size, hashes)
                sets = pa.array([grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], sets, batch.column(2)[start:end]], ["id", "grams", "buckets"])
    return run


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at the threshold shares a bucket with chance ``recall``."""
    kept = 1.0
    for _ in range(DEPTH):
        kept = 1 - (1 - threshold * kept) ** BRANCHES
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - kept)))


def _split(rows: DataFrame) -> DataFrame:
    """One row per set and sampled coordinate; ``path`` names the bucket below."""
    drawn = F.pmod(F.xxhash64("path") + F.col("branch") * 29, F.lit(COORDINATES)).cast("int")
    return (rows.withColumn("branch", F.explode(F.array(*[F.lit(b) for b in range(BRANCHES)])))
            .select("id", "above", F.xxhash64("path", drawn, F.get("signature", drawn)).alias("path")))


def chosen_buckets(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``(id, path, size)``: the final buckets of every set that shares one.

    ``sets`` has ``id`` and ``signature``.  A bucket is final when it holds at
    most ``BUCKET`` sets, when it kept more than ``threshold`` of the bucket
    above it (its sets are alike, and splitting no longer parts them), or at
    the last level.
    """
    runs = F.explode(F.array(*[F.lit(r).cast("long") for r in range(runs_for(recall, threshold))]))
    frontier = sets.select("id", "signature", runs.alias("path"), F.lit(None).cast("long").alias("above"))
    final = None
    for level in range(1, DEPTH + 1):
        children = _split(frontier)
        sizes = written(children.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
        sized = written(children.join(sizes, "path"), "buckets")
        alike = F.coalesce(F.col("size") > threshold * F.col("above"), F.lit(False))
        done = (F.col("size") <= BUCKET) | alike | F.lit(level == DEPTH)
        ended = sized.where(done).select("id", "path", "size")
        final = ended if final is None else final.unionByName(ended)
        rest = sized.where(~done)
        if rest.isEmpty():
            break
        frontier = rest.select("id", "path", F.col("size").alias("above")).join(sets, "id")
    return final


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two of ``sets`` (arrays of distinct values)."""
    n = len(sets)
    shared = np.zeros((n, n), np.float32)
    flat = np.concatenate(sets) if n else np.zeros(0)
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    common = uses > 1
    keep = common[column]
    row, column = row[keep], (np.cumsum(common) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step, total = 8192, int(common.sum())
    for low in range(0, total, step):
        a, b = np.searchsorted(column, [low, low + step])
        part = np.zeros((n, min(step, total - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    return shared


def _compare(threshold: float):
    """Links inside the buckets of one work unit: a row per set that has any."""
    def run(unit: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (path, low, high), rows in unit.groupby(["path", "low", "high"], sort=False):
            rows = rows.drop_duplicates(["id", "grams"])
            if len(rows) < 2:
                continue
            ids, side = rows["id"].to_numpy(), rows["block"].to_numpy()
            sets = [np.frombuffer(g, np.uint32) for g in rows["grams"]]
            size = np.array([len(s) for s in sets], np.float64)
            shared = shared_counts(sets).astype(np.float64)
            links = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-9
            links &= ids[:, None] != ids[None, :]
            if low != high:
                links &= side[:, None] != side[None, :]
            if not links.any():
                continue
            # A pair may meet in several buckets; the smallest path counts it.
            earlier = [np.array([b for b in buckets if b < path], np.int64) for buckets in rows["buckets"]]
            counted = links & (shared_counts(earlier) == 0)
            root = np.arange(len(ids))
            while True:
                nearest = np.minimum(root, np.where(links, root[None, :], len(ids)).min(axis=1))
                if (nearest == root).all():
                    break
                root = nearest
            linked = links.any(axis=1)
            out.append(pd.DataFrame({"id": ids[linked], "near": ids[root[linked]],
                                     "links": counted.sum(axis=1)[linked]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "near": [], "links": []})
    return run


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                           threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class of near duplicates of every row of ``docs``.

    Returns one row per input row: ``id_col``, ``class_id`` (the smallest id
    that chains of links reach), ``copy_of`` (the smallest id with the same
    n-gram set) and ``n_links`` (different n-gram sets at a Jaccard similarity
    of ``threshold`` or more).  Other columns of ``docs`` are not read.

    Texts without words (null, empty, white space) are copies of equal texts,
    null and empty being equal, and have no links.  Rows that share an id
    count as one document: what any of them resembles joins its class.  Rows
    with a null id are returned with a null class.  An n-gram is a 32-bit
    hash; a clash moves a similarity by less than one part in the set's size.
    """
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", id_type), T.StructField("content", T.BinaryType()),
                           T.StructField("signature", T.ArrayType(T.IntegerType()))])
    sketches = written(rows.mapInArrow(_signatures(words), schema), "signatures")
    texts = written(sketches.where("id is not null").groupBy("content")
                    .agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "texts")
    buckets = chosen_buckets(texts.where("size(signature) > 0").select("id", "signature"), threshold, recall)
    members = written(buckets.groupBy("id").agg(F.collect_set(F.struct("path", "size")).alias("found")), "members")

    set_schema = T.StructType([T.StructField("id", id_type), T.StructField("grams", T.BinaryType()),
                               T.StructField("buckets", members.schema["found"].dataType)])
    sets = rows.join(members, "id").select("id", "text", "found").mapInArrow(_sets(words), set_schema)
    # Buckets beyond BUCKET sets are cut into blocks, and every two blocks meet in a unit of their own.
    blocks = F.ceil(F.col("bucket.size") / BUCKET).cast("int")
    met = (sets.withColumn("bucket", F.explode("buckets"))
           .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("id", "grams", F.col("buckets.path").alias("buckets"), F.col("bucket.path").alias("path"),
                   "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    load = buckets.agg(F.sum(F.ceil(F.col("size") / BUCKET))).first()[0] or 0
    units = max(1, math.ceil(load / BUCKET))
    links = written(
        met.groupBy(F.pmod(F.xxhash64("path", "low", "high"), F.lit(units)).alias("unit"))
        .applyInPandas(_compare(threshold), T.StructType([
            T.StructField("id", id_type), T.StructField("near", id_type), T.StructField("links", T.LongType())])),
        "links")

    classes = connected_components(links, "id", "near")
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    named = (texts.select("id", "content").join(classes.withColumnRenamed("node", "id"), "id", "left")
             .join(counts, "id", "left")
             .select("content", F.col("id").alias("copy_of"), F.coalesce("component", "id").alias("class_id"),
                     F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    named = written(named, "classes")
    known = F.col("id").isNotNull()
    return (sketches.select("id", "content").join(named, "content", "left")
            .select(F.col("id").alias(id_col), F.when(known, F.col("class_id")).alias("class_id"),
                    F.when(known, F.col("copy_of")).alias("copy_of"), F.when(known, F.col("n_links")).alias("n_links")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, that of the smallest id.

    Columns and texts are unchanged.  Of rows that share the kept id, one
    stays.  Rows with a null id stay, as nothing names them.
    """
    # Texts are always joined by a sort and merge, so that the work grows evenly with the table.
    classes = near_duplicate_classes(docs.hint("merge"), id_col, text_col, **settings).select(F.col(id_col).alias("id"), "class_id")
    later = classes.where("id <> class_id").select("id").distinct()
    repeated = written(classes.where("id = class_id").groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
                       .select("id").join(later, "id", "left_anti"), "repeated")
    held = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("document"))
    kept = held.hint("merge").join(written(later.unionByName(repeated), "duplicates"), "id", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(held.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    return kept.select("document.*")

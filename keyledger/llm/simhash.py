"""Near duplicates by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits, each the majority over the hashes of a text's word
sequences, so alike texts differ in few bits.  To find all fingerprints within
a few bits of each other, they are sorted by their rank in the Gray code, in
which neighbours differ in one bit and long stretches agree in many.  Every
eight neighbours get a node, every eight nodes another, and so on.  The bits
that all fingerprints below a node share are kept at the highest such node
only.  A search adds up the differences on its way down and leaves a whole
group as soon as there are too many.

Fingerprints within ``d`` bits agree in at least one of ``d + 1`` parts, so
only those that share a part meet in an index.  Groups that stay large are
parted again by their remaining bits, so no task holds an unbounded group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.batches import text_slices
from keyledger.llm.components import connected_components
from keyledger.llm.staging import written

BITS = 64
FANOUT = 8
#: Fingerprints that one index holds; larger groups are parted again.
GROUP = 200_000
SEARCHED_AT_ONCE = 8192


def fingerprint(text: bytes | None, size: int, seed: int) -> int:
    """Majority bits over the hashes of all sequences of ``size`` words."""
    words = text.lower().split() if text else []     # as bytes: A to Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(size, len(words)) - 1
    parts = map(joined.__getitem__, map(slice, (ends - lengths)[:len(words) - last].tolist(), ends[last:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(seed)), np.uint64, len(words) - last)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                 seed: int = 42) -> DataFrame:
    """``id_col`` and ``fingerprint``, a 64-bit integer, of every row of ``docs``."""
    def run(batches):
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                found = [fingerprint(text, words, seed) for text in batch.column(1)[start:end].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit number in the sequence in which neighbours differ in one bit."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


class GrayIndex:
    """Fingerprints in Gray order below nodes that hold their shared bits.

    ``group`` parts the fingerprints: only those of one group are ever compared.
    """

    def __init__(self, codes: np.ndarray, group: np.ndarray) -> None:
        self.order = np.lexsort((gray_rank(codes), group))
        self.codes, self.group = codes[self.order], group[self.order]
        every, some = self.codes, self.codes
        first = last = self.group
        levels = []
        while True:
            levels.append((every, ~(every ^ some), first, last))
            if len(every) <= FANOUT:
                break
            starts = np.arange(0, len(every), FANOUT)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            last = last[np.minimum(starts + FANOUT, len(last)) - 1]
            first = first[starts]
        # From the top: each node's pattern, the bits it adds to those of the node above, and its groups.
        self.levels, above = [], np.zeros(1, np.uint64)
        for pattern, shared, first, last in reversed(levels):
            known = np.repeat(above, FANOUT)[:len(shared)]
            self.levels.append((pattern, shared & ~known, first, last))
            above = shared

    def pairs(self, places: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs within ``most`` bits, of one in ``places`` and a later one."""
        query, node, differences = places, np.zeros(len(places), np.int64), np.zeros(len(places), np.uint8)
        span = FANOUT ** len(self.levels)
        for pattern, own, first, last in self.levels:
            span //= FANOUT
            child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            query, differences = np.repeat(query, FANOUT), np.repeat(differences, FANOUT)
            fits = (child < len(pattern)) & ((child + 1) * span - 1 > query)
            query, node, differences = query[fits], child[fits], differences[fits]
            group = self.group[query]
            differences = differences + np.bitwise_count((self.codes[query] ^ pattern[node]) & own[node])
            fits = (differences <= most) & (first[node] <= group) & (group <= last[node])
            query, node, differences = query[fits], node[fits], differences[fits]
        return query, node


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Adds the links from ``a`` to ``b`` to ``root``, the smallest place that each place is linked to."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _linked(most: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        _, group = np.unique(rows[["fixed", "value"]].to_numpy(), axis=0, return_inverse=True)
        index = GrayIndex(rows["code"].to_numpy().view(np.uint64), group.ravel())
        root = np.arange(len(rows))
        for start in range(0, len(rows), SEARCHED_AT_ONCE):
            join_roots(root, *index.pairs(np.arange(start, min(start + SEARCHED_AT_ONCE, len(rows))), most))
        linked = np.flatnonzero(root != np.arange(len(rows)))
        codes = index.codes.view(np.int64)
        return pd.DataFrame({"code": codes[linked], "near": codes[root[linked]]})
    return run


def parts_of(fixed: int, count: int) -> list[int]:
    """The bits outside ``fixed`` in ``count`` even parts, as masks."""
    free = [bit for bit in range(BITS) if not fixed >> bit & 1]
    return [sum(1 << int(bit) for bit in part) for part in np.array_split(free, count)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_fingerprints(codes: DataFrame, most: int = 3, group: int = GROUP) -> DataFrame:
    """``(code, near)``: links that connect all fingerprints within ``most`` bits of each other.

    ``codes`` has distinct 64-bit integers ``code``.  Not every such pair has a
    link of its own, but a chain of links joins it.
    """
    masks, rest, ready = [0], codes.select("code", F.lit(0).cast("long").alias("fixed")), None
    while True:
        finer = {mask: [mask | part for part in parts_of(mask, most + 1)] for mask in masks}
        masks = sorted(set().union(*finer.values()))
        # At most (most + 1) ** levels masks.
        known = F.create_map(*[c for mask, below in finer.items()
                               for c in (F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)) for m in below]))])
        spread = (rest.select("code", F.explode(known[F.col("fixed")]).alias("fixed"))
                  .withColumn("value", F.col("code").bitwiseAND(F.col("fixed"))))
        sizes = spread.groupBy("fixed", "value").agg(F.count("*").alias("size")).where("size > 1")
        sized = written(spread.join(sizes, ["fixed", "value"]), "fingerprint-groups")
        # Groups whose open bits allow no more fingerprints than an index holds end here too.
        last = 2 ** (BITS - min(mask.bit_count() for mask in masks)) <= group
        small = sized if last else sized.where(F.col("size") <= group)
        ready = small if ready is None else ready.unionByName(small)
        rest = sized.where(F.col("size") > group).select("code", "fixed")
        if last or rest.isEmpty():
            break
    units = max(1, -(-ready.count() // group))
    found = (ready.select("code", "fixed", "value").groupBy(F.pmod(F.xxhash64("fixed", "value"), F.lit(units)).alias("unit"))
             .applyInPandas(_linked(most), "code long, near long"))
    return written(found, "fingerprint-links")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, most: int = 3,
                       seed: int = 42) -> DataFrame:
    """Fingerprint and component of every row of ``docs``.

    Returns one row per input row: ``id_col``, ``fingerprint`` as a 64-bit
    integer and ``component_id``, the smallest id that chains of fingerprints
    within ``most`` bits of each other reach, its own included.

    Texts are lower-cased (A to Z) and parted by ASCII white space; sequences
    of ``words`` words count as often as they occur.  A shorter text is one
    sequence.  Texts without words (null, empty, white space) have fingerprint
    0 and are linked by it like any others.  Repeated rows stay.  A row with a
    null id belongs to a component but never names it.  Other columns of
    ``docs`` are not read.
    """
    marked = written(fingerprints(docs, id_col, text_col, words, seed).withColumnRenamed(id_col, "id"), "fingerprints")
    first = written(marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("id").alias("first")), "fingerprint-codes")
    classes = written(connected_components(near_fingerprints(first.select("code"), most), "code", "near")
                      .select(F.col("node").alias("code"), "component"), "fingerprint-classes")
    members = classes.join(first, "code").unionByName(
        first.join(classes.select(F.col("component").alias("code")).distinct(), "code", "left_semi")
        .withColumn("component", F.col("code")))
    named = members.join(members.groupBy("component").agg(F.min("first").alias("least")), "component").select("code", "least")
    known = first.join(named, "code", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("least", "first").alias("component_id"))
    return marked.join(written(known, "fingerprint-names"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")

"""Passages that repeat themselves back to back, found with a suffix automaton.

A run is a stretch of words in which every word equals the one a period
before it, at least two periods long and as long as possible.  Words are
appended one by one to a suffix automaton.  In its tree of suffix links, the
path from the newest state to the root stands for all suffixes of the text so
far, and a link-cut forest keeps the path in segments whose suffixes last
ended at the same place.  Each appended word visits those segments and
recolours them with its own place.  If a segment's last end lies ``d`` words
back and the segment holds the suffix of length ``d``, then the last ``2 d``
words are a square: a passage of ``d`` words, twice.  Squares of one period
that end at consecutive words make up a run.

Few words of a text can be in any run, so only stretches whose four-word
sequences recur within the stretch enter an automaton.  No run is lost: a run
has at most three consecutive places where such a sequence doesn't recur.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.batches import text_slices

GRAM = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                    T.StructField("period", T.LongType())])


def squares(words: list):
    """``(end, period)`` of every square of ``words`` whose half is no repetition itself, by end."""
    # State 0 is the root; as a child or parent in the forest, 0 means none.
    length, link, following = [0], [0], [{}]
    up, left, right, last_end = [0], [0], [0], [0]

    def add_state(size: int, parent: int, edges: dict) -> int:
        for column, value in ((length, size), (link, parent), (following, edges), (up, parent),
                              (left, 0), (right, 0), (last_end, 0)):
            column.append(value)
        return len(length) - 1

    def rotate(x: int) -> None:
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        else:                               # p was the top of its segment and kept the last end
            last_end[x] = last_end[p]

    def splay(x: int) -> None:
        while True:
            p = up[x]
            if left[p] != x and right[p] != x:
                return
            g = up[p]
            if left[g] == p:
                rotate(p if left[p] == x else x)
            elif right[g] == p:
                rotate(p if right[p] == x else x)
            rotate(x)

    newest = 0
    for end, word in enumerate(words):
        state, newest = newest, add_state(length[newest] + 1, 0, {})
        while word not in following[state]:
            following[state][word] = newest
            if not state:
                break
            state = link[state]
        else:
            target = following[state][word]
            if length[target] > length[state] + 1:
                # The shorter suffixes of ``target`` part from it: a new state above it, in the same segment.
                splay(target)
                above = left[target]
                split = add_state(length[state] + 1, link[target], following[target].copy())
                up[split], left[split], left[target] = target, above, split
                if above:
                    up[above] = split
                link[target] = split
                while following[state].get(word) == target:
                    following[state][word] = split
                    if not state:
                        break
                    state = link[state]
                target = split
            link[newest] = up[newest] = target

        below, state = newest, link[newest]
        while state:
            splay(state)
            parent, lower = up[state], right[state]
            period = end - last_end[state]
            if length[parent] < period <= length[state]:
                yield end, period
            if lower:
                last_end[lower] = last_end[state]
            right[state] = below
            below, state = state, parent
        last_end[below] = end


def runs_of(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``least`` words or more, by start and period."""
    found, growing = [], {}
    for end, period in squares(words):
        start, last = growing.get(period, (0, -2))
        if last != end - 1:
            if last >= 0:
                found.append((start, last - start + 1, period))
            start = end - 2 * period + 1
        growing[period] = start, end
    found += [(start, last - start + 1, period) for period, (start, last) in growing.items()]
    return sorted((s, n, p) for s, n, p in found if n >= least)


def recurring_stretches(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                        least: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts of the stretches of ``hashes`` that can hold a run of ``least`` words.

    Every run inside a stretch lies inside one part.  Words are compared by
    their hashes, which can only make parts longer.
    """
    grams = np.zeros(max(0, len(hashes) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        grams = grams * _FACTOR + hashes[k:k + len(grams)]
    while True:
        before = int((ends - starts).sum())
        counts = np.maximum(ends - starts - GRAM + 1, 0)
        owner = np.repeat(np.arange(len(starts)), counts)
        place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner] + starts[owner]
        _, which, uses = np.unique(grams[place] ^ (owner.astype(np.uint64) * _FACTOR), return_inverse=True,
                                   return_counts=True)
        again = uses[which] > 1
        place, owner = place[again], owner[again]
        opens = np.flatnonzero(np.append(True, (np.diff(place) > GRAM) | (np.diff(owner) > 0))) if len(place) else []
        starts, ends = place[opens], place[np.append(opens[1:], len(place)) - 1] + GRAM if len(place) else place
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        if (ends - starts).sum() > 0.9 * before or not len(starts):
            return starts, ends


def _search(least: int):
    def found(texts: list[bytes | None]) -> tuple[list, list, list]:
        words = [text.split() if text else [] for text in texts]
        ends = np.cumsum([len(w) for w in words])
        flat = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, ends[-1]).view(np.uint64)
        begins = ends - [len(w) for w in words]
        runs = [[] for _ in texts]
        for start, end in zip(*recurring_stretches(flat, begins, ends, least)):
            text = int(np.searchsorted(ends, start, "right"))
            shift = int(start - begins[text])
            runs[text] += [(s + shift, n, p) for s, n, p in runs_of(words[text][shift:int(end - begins[text])], least)]
        once = []
        for own, own_runs in zip(words, runs):
            keep = np.ones(len(own), bool)
            for start, size, period in own_runs:
                keep[start + period:start + size] = False
            once.append(b" ".join([own[i] for i in np.flatnonzero(keep)] if own_runs else own))
        return [len(w) for w in words], runs, once

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            for start, end in text_slices(texts):
                counts, runs, once = found(texts[start:end].to_pylist())
                named = [[dict(zip(RUN.names, r)) for r in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(counts, pa.int64()),
                     pa.array(named, pa.list_(pa.struct([(n, pa.int64()) for n in RUN.names]))),
                     pa.array(once, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])
    return run


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """The periodic runs of every row of ``docs``.

    Returns one row per input row: ``id_col``, ``n_words``, ``runs`` (structs
    of ``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``: the words joined by single spaces, each run cut to its first
    period.  ``period`` is a run's smallest one, and a run has ``least`` words
    and two periods or more.

    Words are parted by ASCII white space and compared as they are.  A null or
    empty text has no words, no runs and an empty ``collapsed``.  Rows with a
    null or repeated id are searched like any other, and other columns of
    ``docs`` are not read.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
            .mapInArrow(_search(least), schema).withColumnRenamed("id", id_col))

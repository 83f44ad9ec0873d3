"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Texts are cut into chunks at white space, and each distinct chunk is encoded
once per worker.  All new chunks of a batch of rows are encoded together: an
index maps every mergeable pair of symbols to all its positions.  The pairs'
ranks are applied in ascending order, each to all its positions at once, and
the pairs that a merge makes join the lists of their own ranks.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.batches import text_slices

#: Splits a text into words, numbers, signs and white space before any merge.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it: no word of a text reaches over the end of such a chunk.
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A worker forgets its chunks beyond this number; most that are rarer never come again.
MAX_CHUNKS = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Chunks(dict):
    """Numbers chunks in the order they are first seen."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary file (tokenizers JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        token_bytes = [b""] * size
        for token, number in vocab.items():
            token_bytes[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            token_bytes[number] = token.encode()
        self.lengths = np.array([len(b) for b in token_bytes], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges])
        self.right = np.array([vocab[b] for _, b in merges])
        self.merged = np.array([vocab[a + b] for a, b in merges])
        made = np.full(size, -1)
        made[self.merged] = np.arange(len(merges))
        if len(set(self.merged.tolist())) < len(merges) or \
                (np.maximum(made[self.left], made[self.right]) >= np.arange(len(merges))).any():
            raise ValueError(f"{path}: a merge comes before the symbols that it joins")
        self.span = size + 1                     # the last symbol parts chunks and is in no pair
        keys = self.left * self.span + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.special_at = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.chunks, self.known = _Chunks(), 0
        self.flat, self.ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; -1 where they never merge."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(sizes + 1) - sizes             # a parting symbol precedes each word
        symbols = np.full(int((sizes + 1).sum()) + 1, self.span - 1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[first - 1] = inside[-1] = False
        symbols[inside] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Enters the pairs that start at these positions."""
            ranks = self._ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if low < high:
                    rank = int(ranks[low])
                    if rank not in positions:
                        positions[rank] = []
                        heapq.heappush(active, rank)
                    positions[rank].append(at[low:high])

        index(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = positions.pop(rank)
            at = _distinct(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:            # of overlapping pairs, every second one merges
                fresh = np.append(True, after[at[:-1]] != at[1:])
                start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            index(_distinct(np.concatenate([before[at], at])))
        keep = inside & (symbols >= 0)
        counts = np.add.reduceat(keep, first - 1, dtype=np.int64) if len(words) else sizes
        return symbols[keep].astype(np.int32), counts

    def _learn(self) -> None:
        """Encodes the chunks that were numbered since the last call."""
        new = list(self.chunks)[self.known:]
        if new:
            words, owner = [], []
            for i, chunk in enumerate(new):
                for word in WORDS.findall(chunk):
                    words.append(word.encode())
                    owner.append(i)
            ids, counts = self.merge(words)
            total = np.bincount(owner, weights=counts, minlength=len(new)).astype(np.int64)
            self.flat.append(ids)
            self.ends.append(self.ends[-1][-1] + np.cumsum(total))
            self.flat, self.ends = [np.concatenate(self.flat)], [np.concatenate(self.ends)]
            self.known += len(new)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin.

        Null texts are empty.  The text of a special token becomes its id.
        """
        if len(self.chunks) > MAX_CHUNKS:
            self.forget()
        number, parts, pieces = self.chunks.__getitem__, [], []
        for text in texts:
            found = []
            if text:
                place = 0
                for special in self.special_at.finditer(text):
                    found += [*map(number, CHUNKS.findall(text[place:special.start()])),
                              -1 - self.special[special.group()]]
                    place = special.end()
                found += map(number, CHUNKS.findall(text[place:] if place else text))
            parts.append(np.array(found, np.int64))
            pieces.append(len(found))
        self._learn()
        flat, ends = self.flat[0], self.ends[0]
        chunk = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        plain = chunk >= 0
        low = np.where(plain, ends[np.where(plain, chunk, 0)], 0)
        sizes = np.where(plain, ends[np.where(plain, chunk, -1) + 1] - low, 1)
        stop = np.cumsum(sizes)
        ids = _gather(flat, low, sizes) if len(flat) else np.zeros(int(stop[-1]) if len(stop) else 0, np.int32)
        ids[(stop - sizes)[~plain]] = -1 - chunk[~plain]
        return ids, np.append(0, stop)[np.append(0, np.cumsum(pieces, dtype=np.int64))]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return _gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``; bytes that form no character become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _gather(flat: np.ndarray, low: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` that begin at ``low``, one after another."""
    shift = low - (np.cumsum(sizes) - sizes)
    return flat[np.minimum(np.repeat(shift, sizes) + np.arange(int(sizes.sum())), len(flat) - 1)]


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    """The codec of ``path``, read once by each worker."""
    return BytePairCodec(path)


def slices(texts: list[str | None], letters: int = 16_000_000):
    """Runs of texts with about so many letters together."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held > letters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``, the ids of each whole text as an array of int.

    ``vocabulary`` is a byte-level BPE file that every machine can open.  A
    null text has no ids, like an empty one.  A column already called
    ``ids_col`` is replaced; all others pass through.
    """
    kept = docs.drop(ids_col)
    at = kept.columns.index(text_col)

    def run(batches):
        encoder = codec(vocabulary)
        for batch in batches:
            for start, end in text_slices(batch.column(at)):
                part = batch.slice(start, end - start)
                ids, bounds = encoder.encode(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                    [*part.schema.names, ids_col])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode_ids(docs: DataFrame, vocabulary: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with ``out_col``, the text that the ids of ``ids_col`` stand for.

    Null ids give an empty text.  A column already called ``out_col`` is replaced.
    """
    @F.pandas_udf("string")
    def decoded(ids):
        decoder = codec(vocabulary)
        return ids.map(lambda x: "" if x is None else decoder.decode(np.asarray(x, np.int64)))

    return docs.withColumn(out_col, decoded(F.col(ids_col)))

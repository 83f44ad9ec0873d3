"""Token counts of a document's sections or fields.

Tokens reach over white space and punctuation, so the parts of a document
encoded one by one don't add up to the tokens of the whole.  Here the whole
document is encoded once.  Each token's span of characters is then matched
with the spans of the sections, and a token that crosses a boundary counts
where most of its characters lie, in the earlier section if two hold as many.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.bpe import BytePairCodec, codec, slices

COUNTED = T.StructType([
    T.StructField("section", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("n_tokens", T.LongType())])


def token_spans(encoder: BytePairCodec, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last character of every token, and where each text's tokens begin.

    A character whose bytes lie in two tokens belongs to both spans.
    """
    ids, bounds = encoder.encode(texts)
    data = np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8)
    letter = np.cumsum((data & 0xC0) != 0x80) - 1            # of each byte, over all texts
    stop = np.cumsum(encoder.lengths[ids])
    start = stop - encoder.lengths[ids]
    first = np.cumsum([0, *(len(t or "") for t in texts)])
    shift = np.repeat(first[:-1], np.diff(bounds))
    return letter[start] - shift, letter[stop - 1] + 1 - shift, bounds


def owners(start: np.ndarray, end: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Index of the section that each token counts for; -1 for a token outside all.

    ``sections`` has a row (start, end) for each section, in order and without overlaps.
    """
    if not len(sections):
        return np.full(len(start), -1)
    at = np.maximum(np.searchsorted(sections[:, 1], start, "right"), 0)
    best, owner = np.zeros(len(start), np.int64), np.full(len(start), -1)
    open_ = np.flatnonzero(at < len(sections))
    while len(open_):
        i = at[open_]
        shared = np.minimum(end[open_], sections[i, 1]) - np.maximum(start[open_], sections[i, 0])
        more = shared > best[open_]
        best[open_[more]], owner[open_[more]] = shared[more], i[more]
        at[open_] += 1
        open_ = open_[(at[open_] < len(sections)) & (sections[np.minimum(at[open_], len(sections) - 1), 0] < end[open_])]
    return owner


def sections_between(text: str | None, separator: re.Pattern) -> np.ndarray:
    """Spans of ``text`` that end with a separator or with the text."""
    ends = [m.end() for m in separator.finditer(text or "") if m.end()]
    if not ends or ends[-1] < len(text):
        ends.append(len(text or ""))
    return np.column_stack([[0, *ends[:-1]], ends]).astype(np.int64)


def joined_fields(*fields: str, separator: str = "\n"):
    """Two columns for one document made of several fields: its text, and the
    fields' spans as ``token_counts`` takes them.  Null fields are empty."""
    texts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    spans, at = [], F.lit(0)
    for text in texts:
        spans.append(F.struct(at.cast("long").alias("start"), (at + F.length(text)).cast("long").alias("end")))
        at = at + F.length(text) + len(separator)
    return F.concat_ws(separator, *texts), F.array(*spans)


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 sections: str = "\n", sections_col: str | None = None) -> DataFrame:
    """Tokens of every section of every document.

    ``vocabulary`` is a byte-level BPE file that every machine can open.
    Sections end with a match of the pattern ``sections``; or ``sections_col``
    names a column of their spans, an array of (start, end) in characters, in
    order and without overlaps.  Returns ``id_col``, ``section`` (from 0; -1
    for tokens outside all given spans, if any), ``start``, ``end`` and
    ``n_tokens``.  The sections' counts add up to the tokens of the whole text.
    A null or empty text is one section without tokens.  Repeated rows give
    repeated results; other columns aren't read.
    """
    columns = [F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")]
    rows = docs.select(*columns, *([F.col(sections_col).alias("spans")] if sections_col else []))
    pattern = re.compile(sections)

    def run(batches):
        encoder = codec(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans = batch.column(2).to_pylist() if sections_col else None
            for low, high in slices(texts):
                start, end, bounds = token_spans(encoder, texts[low:high])
                out, sizes = [], []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:]), low):
                    own = sections_between(texts[i], pattern) if spans is None else np.array(
                        [list(s.values()) for s in spans[i] or []], np.int64).reshape(-1, 2)
                    owner = owners(start[a:b], end[a:b], own)
                    n = np.bincount(owner + 1, minlength=len(own) + 1)
                    outside = [[-1, 0, len(texts[i] or ""), n[0]]] if n[0] else []
                    out += [np.array(outside, np.int64).reshape(-1, 4),
                            np.column_stack([np.arange(len(own)), own, n[1:]])]
                    sizes.append(len(own) + len(outside))
                table = np.concatenate(out)
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(low, high), sizes)))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(np.ascontiguousarray(table[:, k])) for k in range(4))], ["id", *COUNTED.names])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *COUNTED.fields])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)

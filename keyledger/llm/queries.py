"""The operators applied to whole tables of a folder, one function of
(spark, tables folder) each."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm import bpe, mixing, neighbours, personal_data, quality, staging, topk_search, toxicity, url_rules
from keyledger.llm.near_duplicates import near_duplicate_classes
from keyledger.llm.simhash import simhash_components
from keyledger.llm.token_counts import token_counts
from keyledger.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(id_col: Column, folds: int) -> Column:
    """Fold of a row by a checksum of its id; null ids count as an empty id."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % folds


def document_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicate_classes(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; fold 1 of 3 is held out of the fit."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


@F.pandas_udf(T.StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest())


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document's token ids and of the text decoded from them."""
    vocabulary = vocabulary_path()
    ids = bpe.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode_ids(ids, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_digest("token_ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document with its evidence; fold 0 of 5 is held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "matched", "examples")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    index = staging.written(neighbours.index_vectors(_table(spark, root, "embeddings")), "vector-index")
    return neighbours.nearest_neighbours(index, F.col("id") % 20 == 0, 20)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))

    def listed(kind: str) -> Column:
        return F.transform(F.col("personal")[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = F.concat(*map(listed, personal_data.PATTERNS))
    count = lambda kind: F.size(F.col("personal")[kind]).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.PATTERNS), base.alias("base"), listed("term").alias("terms")).select(
        "doc_id", *[f"n_{kind}" for kind in personal_data.PATTERNS], F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
        F.array_join(F.concat("base", "terms"), ",").alias("spans"))


def document_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts(_table(spark, root, "documents"), vocabulary_path())


#: Host, path and verdict of the rules for web pages.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every web page."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, PAGE_RULES)) + " AS rules(host, path, verdict)")
    return url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def embedding_top_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best exact matches of every fiftieth embedding, in whole-number weights."""
    vectors = _table(spark, root, "embeddings").withColumn("weights", topk_search.whole_weights(F.col("embedding")))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash_components(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

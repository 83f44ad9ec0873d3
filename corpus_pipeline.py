"""From raw documents to token ids: drop poor texts and near duplicates, take
out personal data, mix the sources and encode.

Each stage takes (spark, documents, tables folder) and returns the documents
that it keeps, in their columns; the last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.bpe import encode_texts
from keyledger.llm.mixing import mix_sources
from keyledger.llm.near_duplicates import without_near_duplicates
from keyledger.llm.personal_data import without_personal_data
from keyledger.llm.quality import good_texts
from keyledger.llm.queries import vocabulary_path
from keyledger.llm.staging import written
from keyledger.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept; they learn from all labels."""
    return good_texts(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def take_out_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix holds it."""
    mixed = mix_sources(docs)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return mixed.withColumn("_copy", copies).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", take_out_personal_data),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

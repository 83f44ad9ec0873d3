"""Lookups on the current table by airport, airline or a table of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.text import upper_root
from keyledger.schemas import TABLE_COLUMNS


def by_airport(table: DataFrame, airport: Column) -> DataFrame:
    """Routes leaving from or arriving at ``airport`` (compared upper-cased, as
    stored, without trimming), with ``role`` source, destination or both."""
    code = upper_root(airport)
    src, dst = F.col("source_airport") == code, F.col("destination_airport") == code
    role = (F.when(src & dst, F.lit("both")).when(src, F.lit("source")).when(dst, F.lit("destination")))
    return table.where(src | dst).select(*TABLE_COLUMNS, role.alias("role"))


def by_airline(table: DataFrame, airline: Column) -> DataFrame:
    """Routes of one airline, compared exactly (case-sensitive, untrimmed)."""
    return table.where(F.col("airline") == airline).select(*TABLE_COLUMNS)


def by_ids(table: DataFrame, requested: DataFrame, id_column: str) -> DataFrame:
    """Stored rows named by a table of ids, each once, with how many requests
    name it.  Requests are counted per id first (map-side), so the join sees
    one row per requested id."""
    counts = (requested.where(F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.count(F.lit(1)).alias("requests")))
    return table.join(counts, "id").select(*TABLE_COLUMNS, F.col("requests").cast("long").alias("requests"))

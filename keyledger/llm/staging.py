"""Written intermediate tables, so that a lost executor never costs a whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyledger.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Cuts the lineage, and gives the planner the table's real size, so that it
    broadcasts the table only where it is small.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

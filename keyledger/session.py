"""Session helpers: where jobs may write their working tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so a lost
    executor never takes needed files with it.  Only a local-mode session
    without the setting gets a fresh temporary folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="keyledger-")
    jdir = sc._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame, name: str = "staged") -> DataFrame:
    """``df`` written below the checkpoint folder and read back, so later stages
    and retries start from the written files.  The planner then knows the table's
    real size, which it underestimates by far behind a parser, and broadcasts it
    only where it is small."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/keyledger/{name}-{uuid.uuid4().hex[:12]}"

"""Where jobs keep tables they write to cut lineage or to share results.

The cluster names one shared folder in ``spark.checkpoint.dir``; work tables go
below it. Jobs never invent a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for work tables.

    ``spark.checkpoint.dir``, or the context's checkpoint folder. Without one the
    job stops, since a machine-local folder would lose tables on a cluster.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for work tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/landlens/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder below the shared folder and read it back.

    Cuts the lineage like a checkpoint, and later passes that need only a
    few columns read only those.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_table(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it.

    The size is checked with a bounded count, so the broadcast never grows
    with the data; beyond the bound the join falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

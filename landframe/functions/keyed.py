"""Keyed random numbers and lineage cutting.

Spark's ``rand()`` depends on partitioning, so repeated runs on a different cluster
would draw differently. Every random choice in this library instead hashes a seed, a
purpose label and the row's key: ``u = (h + 0.5) / 2**52`` where ``h`` is the first 13
hex digits (52 bits) of ``md5("seed|purpose|key...")``. The same seed then gives the
same draw on any partitioning, and ``u`` is strictly inside (0, 1).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform (0, 1) double determined by seed, purpose and the key columns."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("~")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only when the
    session runs in local mode and names none is a fresh folder made under the system
    temp directory; on a cluster an unset directory is an error, since executors must
    share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="landframe-ckpt-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of an iterative intermediate (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def deal_by(df: DataFrame, key: str, rows: int, most: int = 1_000_000) -> DataFrame:
    """Rows dealt by key to tasks of about ``most`` rows each, where the largest table at hand has ``rows``.

    The number of tasks follows the data, so sorting or grouping large tables takes no more
    memory in a task than small ones. It is never below the session's shuffle partitions.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // most)), key)


__all__ = ["deal_by", "keyed_uniform", "checkpoint_dir", "cut_lineage"]

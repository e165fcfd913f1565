"""Tables that are replaced in one step.

Every run writes its rows to a folder of their own and then adds one line to the table's small
list of versions. Readers look the newest version up there, so they see the old or the new
table, never parts of both, and earlier versions stay readable. A table may consist of named
parts, such as years, that are replaced one by one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "part string, version string"


def publish(df: DataFrame, path: str, part: str = "") -> DataFrame:
    """Replace the table at ``path``, or one part of it, by ``df``; returns it as written."""
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/rows/{version}")
    line = df.sparkSession.createDataFrame([(str(part), version)], VERSION).coalesce(1)
    line.write.mode("append").parquet(f"{path}/versions")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows/{version}")


def versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The newest version of each part; empty if nothing was published there."""
    try:
        told = spark.read.schema(VERSION).parquet(f"{path}/versions")
    except AnalysisException:
        return {}
    return {r.part: r.version for r in told.groupBy("part").agg(F.max("version").alias("version")).collect()}


def published(spark: SparkSession, path: str, part: str = "") -> DataFrame | None:
    """The current rows of the table, or of one part of it; None if it was never published."""
    version = versions(spark, path).get(str(part))
    return spark.read.parquet(f"{path}/rows/{version}") if version else None

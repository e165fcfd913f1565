"""Shared table access for the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from landframe.functions.keyed import checkpoint_dir
from landframe.sources.tables import read_table


def tables(spark: SparkSession, root: str | Mapping[str, DataFrame], *names: str) -> list[DataFrame]:
    """Tables by name, from a folder or from frames that an earlier step has changed."""
    return [root[n] if isinstance(root, Mapping) else read_table(spark, root, n) for n in names]


def output_folder(spark: SparkSession) -> str:
    """Where jobs leave their tables: ``spark.landframe.output.dir``, or else the shared checkpoint folder."""
    return (spark.conf.get("spark.landframe.output.dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/output").rstrip("/")


def new_output(spark: SparkSession, job: str) -> str:
    """A new folder for the tables that a run of ``job`` writes.

    Folder names sort by time: the last one holds the current tables, earlier runs stay whole.
    """
    return f"{output_folder(spark)}/{job}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"

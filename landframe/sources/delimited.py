"""Delimited text files: skim tables in, extracts and travel-model tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MISSING_SKIM = -9999.0


def export_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = True) -> None:
    """Write a header line and one line per row.

    ``single_file`` writes one part file, which outside tools expect for zone-level tables
    (a few thousand rows). Record-level extracts should pass ``single_file=False`` so every
    task writes its own part in parallel.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def read_skim_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of a skim file from the quoted list beside it; the two zone columns are from and to."""
    names = [n.strip().strip('"').lower() for n in spark.read.text(path).first()[0].split(",")]
    zones = iter(["from_zone_id", "to_zone_id"])
    return [next(zones) if n == "zoneid" else n for n in names]


def read_od_matrix(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Skim file without a header; ``columns`` names its fields in order, and blanks become -9999."""
    zones = {"from_zone_id", "to_zone_id"}
    schema = T.StructType([T.StructField(c, T.IntegerType() if c in zones else T.DoubleType()) for c in columns])
    df = spark.read.schema(schema).option("header", False).option("sep", sep).csv(path)
    return df.fillna(MISSING_SKIM, subset=[c for c in columns if c not in zones])

"""Projections, filters and cleaning of record tables.

Every function is a single ``select``/``where`` over built-in expressions, so the work is
one narrow stage that whole-stage code generation fuses with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landframe.functions.columns import bin_right_closed, finite_or_null, is_non_finite
from landframe.operators.windows import null_safe_join

# Building types kept out of moves and choice: civic, utility and special-use codes.
PROTECTED_TYPES = (11, 13, 14, 52, 53, 92, 93, 94, 95)
# Placeholder buildings that park households without a real home.
PLACEHOLDER_IDS = (90_000_000, 99_999_999)

# General building types by type code ranges (inclusive).
GENERAL_TYPES = (
    ("residential", ((81, 84),)),
    ("industrial", ((21, 33),)),
    ("office", ((41, 53),)),
    ("retail", ((61, 65),)),
    ("institutional", ((71, 71), (91, 95))),
)

# Head-of-household age bins, right-closed, labelled 1..6.
HEAD_AGE_EDGES = (-1, 4, 17, 24, 34, 64, 200)
HEAD_AGE_LABELS = (1, 2, 3, 4, 5, 6)

# Person age bins, right-closed, labelled by their lower age.
PERSON_AGE_EDGES = (-1, 15, 19, 21, 24, 29, 34, 44, 54, 59, 61, 64, 69, 74, 199)
PERSON_AGE_LABELS = (0, 16, 20, 22, 25, 30, 35, 45, 55, 60, 62, 65, 70, 75)


def select_where(df: DataFrame, columns: Sequence[str] | None = None, filters: Sequence[str | Column] = ()) -> DataFrame:
    """Project and AND a list of predicates (Spark SQL text or Columns); none keeps all rows."""
    out = df
    for f in filters:
        out = out.where(F.expr(f) if isinstance(f, str) else f)
    return out.select(*columns) if columns else out


def filter_by_bounds(df: DataFrame, rule: Mapping[str, object], ignore: Sequence[str] = ()) -> DataFrame:
    """Rule-row filter: ``x_min`` is >=, ``x_max`` is strictly <, other names are equality.

    None or NaN entries and names in ``ignore`` set no condition.
    """
    cond = F.lit(True)
    for name, value in rule.items():
        if name in ignore or value is None or (isinstance(value, float) and value != value):
            continue
        if name.endswith("_min"):
            cond = cond & (F.col(name[:-4]) >= F.lit(value))
        elif name.endswith("_max"):
            cond = cond & (F.col(name[:-4]) < F.lit(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def unit_prices(buildings: DataFrame, ratio: float = 0.7, cap: float = 1000.0, uplift: float = 1.0) -> DataFrame:
    """Residential and non-residential price per square foot from market value.

    ``v = max(value, 0) / ratio`` over the floor area; an undefined, negative or too large
    price becomes 0 (not the cap). NaN or null value leaves both undefined, hence 0.
    """
    mv = F.col("market_value")
    v = F.when(mv.isNotNull() & ~F.isnan(mv), F.greatest(mv, F.lit(0.0)))
    spu = finite_or_null("sqft_per_unit")
    res_area = F.floor(spu).cast("double") * F.col("residential_units").cast("double")
    nonres = F.try_divide(v / F.lit(ratio), F.col("non_residential_sqft").cast("double"))
    res = F.try_divide(v / F.lit(ratio), res_area) * F.lit(uplift)

    def clean(p: Column) -> Column:
        ok = p.isNotNull() & ~is_non_finite(p) & (p >= 0) & (p <= F.lit(cap))
        return F.when(ok, p).otherwise(F.lit(0.0))

    return buildings.select("building_id", clean(res).alias("price_res"), clean(nonres).alias("price_nonres"))


def undevelopable_share(parcels: DataFrame) -> DataFrame:
    """Percent of a parcel that cannot be developed: 100 if not developable, +10 if partly."""
    dev = F.col("is_developable")
    base = F.coalesce(F.col("pct_undev"), F.lit(0))
    raw = F.when(dev == 0, F.lit(100)).when(dev == 2, base + 10).otherwise(base)
    clipped = F.least(F.greatest(raw, F.lit(0)), F.lit(100))
    return parcels.select("parcel_id", F.when(dev.isNull(), F.lit(0)).otherwise(clipped).cast("int").alias("pct_undev_out"))


def flag_protected(buildings: DataFrame, types: Sequence[int] = PROTECTED_TYPES, placeholder_ids=PLACEHOLDER_IDS) -> DataFrame:
    """Recompute sp_filter: -2 for placeholder ids, -1 for protected types or landmarks, else 0."""
    lo, hi = placeholder_ids
    out = (
        F.when(F.col("building_id").between(lo, hi), F.lit(-2))
        .when(F.col("building_type_id").isin(*types) | (F.col("sp_filter") == -1), F.lit(-1))
        .otherwise(F.lit(0))
    )
    return buildings.select(
        "building_id",
        out.alias("sp_filter_out"),
        (~out.eqNullSafe(F.col("sp_filter"))).alias("changed"),
    )


def sanitize_features(df: DataFrame, skip: Sequence[str], key: str) -> DataFrame:
    """Numeric columns not skipped, as doubles, with null, NaN and infinities made 0."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in skip and f.name != key]
    return df.select(key, *[F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in cols])


def impute_modes(df: DataFrame, mode_cols: Sequence[str], fills: Mapping[str, object]) -> DataFrame:
    """Fill nulls with each column's most frequent value (smallest on a tie) or a constant."""
    modes = df.agg(*[F.mode(c, True).alias(f"__mode_{c}") for c in mode_cols])
    j = null_safe_join(df, modes, [], "left")
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if name in mode_cols:
            c = F.coalesce(c, F.col(f"__mode_{name}"))
        elif name in fills:
            c = F.coalesce(c, F.lit(fills[name]))
        out.append(c.cast(dtype).alias(name))
    return j.select(*out)


def recode_ranges(col: str, mapping=GENERAL_TYPES, other: str = "other") -> Column:
    """Map codes to labels by inclusive ranges; unmatched codes get ``other``."""
    expr = None
    for label, ranges in mapping:
        cond = None
        for lo, hi in ranges:
            c = F.col(col).between(lo, hi)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def head_age_bin(col: str = "age_of_head") -> Column:
    return bin_right_closed(col, HEAD_AGE_EDGES, HEAD_AGE_LABELS)


def person_age_bin(col: str = "age") -> Column:
    """Fourteen right-closed age bins labelled by lower age; null or outside gives 0."""
    return F.coalesce(bin_right_closed(col, PERSON_AGE_EDGES, PERSON_AGE_LABELS), F.lit(0))


def split_unplaced(df: DataFrame, col: str = "building_id") -> tuple[DataFrame, DataFrame]:
    """(placed rows, unplaced rows); -1 and null both mean unplaced."""
    un = F.col(col).isNull() | (F.col(col) == -1)
    return df.where(~un), df.where(un)

"""Joins: lookups along foreign keys, band joins to rule tables, keyed updates and gaps.

Catalyst picks the physical join. Rule, rate and version tables are small by nature
(a row per segment or per year), so they are the broadcast side whenever Spark's size
estimate allows; record tables are always joined by shuffle on their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landframe.operators.geography import is_unplaced


def lookup(child: DataFrame, parent: DataFrame, key: str, few: int = 1000) -> DataFrame:
    """Left join to a table with unique keys in which a frequent key weighs on no task.

    Fewer than ``few`` keys can each hold more than one ``few``-th of the child's rows. Their
    parent rows are sent to every task, and the child's rows under them, like those with a null
    key, are dealt out by their content. All others are joined by a shuffle on the key.
    """
    cols = [c for c in parent.columns if c != key]
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    often = counts.crossJoin(counts.agg(F.sum("__n").alias("__all"))).where(F.col("__n") * few > F.col("__all")).select(key)
    row = F.struct(F.lit(True).alias("found"), *cols)
    known = often.join(parent.select(key, row.alias("__own")), key, "left").withColumn("__often", F.lit(True))
    tagged = child.join(F.broadcast(known), key, "left").withColumn("__apart", F.col("__often").isNotNull() | F.col(key).isNull())
    tagged = tagged.withColumns({
        "__key": F.when(~F.col("__apart"), F.col(key)),
        "__part": F.when(F.col("__apart"), F.xxhash64(*child.columns)).otherwise(F.lit(0)),
    })
    # Always 0, but computed: the optimizer would take a constant out of the shuffle's keys.
    nil = F.pmod(F.xxhash64(key), F.lit(1)).cast("long")
    rest = parent.select(F.col(key).alias("__key"), nil.alias("__part"), row.alias("__row"))
    found = F.coalesce("__own", "__row")
    joined = tagged.join(rest, ["__key", "__part"], "left")
    return joined.select(*child.columns, *[found.getField(c).alias(c) for c in cols])


def denormalize(target: DataFrame, steps: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chain of joins along declared foreign keys: (table, key, how) applied in order.

    Left joins split frequent keys, so their tables need unique keys (see ``lookup``).
    """
    out = target
    for table, key, how in steps:
        out = lookup(out, table, key) if how == "left" else out.join(table, key, how)
    return out


def representatives(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Per key: row count and, per column, the value of the lowest ``order`` where it is not null.

    ``min_by`` aggregates partially on each task, so a key repeated a billion times is
    reduced before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("n_households")]
    for c in cols:
        aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c))
    return df.groupBy(key).agg(*aggs)


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the smallest row in order of all columns (nulls first)."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("__r")).select(key, *[F.col(f"__r.{c}").alias(c) for c in others])


def gap_to_target(actual: DataFrame, target: DataFrame, on: Sequence[str] | str, actual_col: str, target_col: str) -> DataFrame:
    """Full outer join of actual and target counts; a missing side counts as 0; gap = target - actual."""
    keys = [on] if isinstance(on, str) else list(on)
    j = actual.join(target, keys, "full_outer").fillna(0, subset=[actual_col, target_col])
    return j.withColumn("gap", F.col(target_col) - F.col(actual_col))


def overlay_max(base: DataFrame, scenario: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the larger of base and scenario values, skipping nulls on either side."""
    s = scenario.select(key, *[F.col(c).alias(f"__s_{c}") for c in cols])
    j = base.select(key, *cols).join(s, key, "left")
    return j.select(key, *[F.greatest(F.col(c), F.col(f"__s_{c}")).alias(f"{c}_out") for c in cols])


def band_join(rows: DataFrame, rules: DataFrame, equal: Sequence[str], bounds: Sequence[str], rule_id: str, inclusive: bool = True) -> DataFrame:
    """Rows matched to rule rows by equality keys plus ``x_min``/``x_max`` bounds (-1 is open).

    A null row value fails any bound that is not open. Inclusive bounds are used for
    control totals; pass ``inclusive=False`` for the half-open ``[min, max)`` form.
    Each row keeps only its lowest matching ``rule_id``.
    """
    r = rules.select(*[F.col(c).alias(f"__r_{c}") for c in rules.columns])
    cond = None
    for k in equal:
        c = rows[k] == r[f"__r_{k}"]
        cond = c if cond is None else cond & c
    for b in bounds:
        lo, hi = r[f"__r_{b}_min"], r[f"__r_{b}_max"]
        upper = rows[b] <= hi if inclusive else rows[b] < hi
        c = ((lo == -1) | (rows[b] >= lo)) & ((hi == -1) | upper)
        cond = c if cond is None else cond & c
    return rows.join(r, cond, "inner")


def vacant_units(buildings: DataFrame, households: DataFrame) -> DataFrame:
    """Available buildings (sp_filter 0, hu_filter 0) with residential units minus occupants."""
    occ = households.where(~is_unplaced()).groupBy("building_id").agg(F.count(F.lit(1)).alias("__occ"))
    avail = buildings.where((F.col("sp_filter") == 0) & (F.col("hu_filter") == 0)).select("building_id", "residential_units")
    return avail.join(occ, "building_id", "left").select(
        "building_id", (F.col("residential_units") - F.coalesce(F.col("__occ"), F.lit(0))).cast("int").alias("vacant")
    )


def effective_version(rows: DataFrame, versions: DataFrame, year_col: str = "year", valid_from: str = "valid_from") -> DataFrame:
    """As-of join: each row gets the version with the latest ``valid_from <= year``.

    Versions are few, so they become intervals [valid_from, next valid_from) with ``lead``
    over the small version table and the rows join by a range condition.
    """
    w = Window.orderBy(valid_from)
    iv = versions.withColumn("__until", F.lead(valid_from).over(w))
    cond = (rows[year_col] >= iv[valid_from]) & (iv["__until"].isNull() | (rows[year_col] < iv["__until"]))
    return rows.join(F.broadcast(iv), cond, "inner").drop("__until")


def remap_od(od: DataFrame, xref: DataFrame, offset: int, src: str = "zone_id", dst: str = "new_zone_id") -> DataFrame:
    """Translate from/to zone ids through a crosswalk; an unmapped id becomes ``id + offset``."""
    x = xref.select(F.col(src).alias("__k"), F.col(dst).alias("__v"))
    out = od
    for c in ("from_zone_id", "to_zone_id"):
        out = out.join(x.withColumnRenamed("__k", c), c, "left").withColumn(
            c, F.coalesce(F.col("__v"), F.col(c) + F.lit(offset)).cast("int")
        ).drop("__v")
    return out.select(*od.columns)


def first_rule(matched: DataFrame, row_key: Sequence[str], rule_order: Column | str) -> DataFrame:
    """Keep, per row key, the matched rule with the lowest order value."""
    order = F.col(rule_order) if isinstance(rule_order, str) else rule_order
    w = Window.partitionBy(*row_key).orderBy(order)
    return matched.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def import_skims(skims: DataFrame, xref: DataFrame, offset: int, missing: float = -9999.0) -> DataFrame:
    """Skim rows with zone ids translated through a crosswalk and missing transit decoded to null."""
    out = remap_od(skims, xref, offset)
    return out.withColumn("transit_time", F.when(F.col("transit_time") != F.lit(missing), F.col("transit_time")))


def skims_by_year(skims: DataFrame, versions: DataFrame, years: DataFrame, value: str = "am_travel_time") -> DataFrame:
    """Each year's skim rows under the version in force: (version, valid_from, factor) scales ``value``."""
    v = effective_version(years, versions)
    return skims.join(F.broadcast(v), F.lit(True)).select(
        "year", "from_zone_id", "to_zone_id", "version", (F.col(value) * F.col("factor")).alias(value)
    )


def shift_costs(costs: DataFrame, multipliers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cost per square foot times a factor per (keys); rows without a factor keep their cost."""
    j = costs.join(multipliers, list(keys), "left")
    return j.withColumn("cost", F.col("base_cost") * F.coalesce(F.col("multiplier"), F.lit(1.0))).drop("multiplier")

"""Window-like computations: quantile bins, standardization, growth, running budgets, ids.

Ranking inside very large groups is the scale hazard here: a window partitioned by a
handful of large areas runs in a handful of tasks. ``rank_by_uniform`` therefore splits
every group into buckets on the leading bits of its keyed uniform number, ranks inside
the (group, bucket) pieces and adds the counts of earlier buckets, which is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join where null keys match null keys (a null group is a group of its own)."""
    if not keys:
        return left.join(F.broadcast(right), F.lit(True), how)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def quantile_cuts(df: DataFrame, col: str, by=None, qs: Sequence[float] = (0.25, 0.5, 0.75), name: str = "cuts") -> DataFrame:
    """Linearly interpolated percentiles of ``col`` per group, as an array column."""
    g = df.groupBy(*_keys(by))
    pct = F.percentile(F.col(col).cast("double"), F.array(*[F.lit(float(q)) for q in qs]))
    return g.agg(pct.alias(name))


def bin_by_cuts(value: Column | str, cuts: Column | str) -> Column:
    """1 plus the number of cuts strictly below the value (right-closed; not equal tiling)."""
    v = F.col(value) if isinstance(value, str) else value
    c = F.col(cuts) if isinstance(cuts, str) else cuts
    return F.when(v.isNotNull(), F.lit(1) + F.size(F.filter(c, lambda x: x < v.cast("double"))))


def quantile_bins(df: DataFrame, col: str, by=None, qs=(0.25, 0.5, 0.75), out: str = "quantile") -> DataFrame:
    """Attach the right-closed quantile bin of ``col`` computed within each group."""
    keys = _keys(by)
    cuts = quantile_cuts(df, col, keys, qs, "__cuts")
    joined = null_safe_join(df, cuts, keys, "left")
    return joined.withColumn(out, bin_by_cuts(col, "__cuts")).drop("__cuts")


def standardize(df: DataFrame, cols: Sequence[str], by=None, ddof: int = 1, prefix: str = "z_") -> DataFrame:
    """Z-scores within groups; 0 where the deviation is 0 or undefined."""
    keys = _keys(by)
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    stats = df.groupBy(*keys).agg(
        *[F.avg(c).alias(f"__m_{c}") for c in cols], *[sd(c).alias(f"__s_{c}") for c in cols]
    )
    j = null_safe_join(df, stats, keys, "left")
    zs = []
    for c in cols:
        s = F.col(f"__s_{c}")
        z = F.when(s.isNull() | F.isnan(s) | (s == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"__m_{c}")) / s)
        zs.append(z.alias(prefix + c))
    drop = [f"__m_{c}" for c in cols] + [f"__s_{c}" for c in cols]
    return j.select("*", *zs).drop(*drop)


def cumulative_product(rates: DataFrame, by: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Running product of yearly factors per group (groups are small rate tables)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rates.withColumn(out, F.product(value).over(w))


def running_total_by_uniform(
    df: DataFrame, by, u: str, key: str, value: Column | str | None = None, out: str = "rank", buckets: int = 256
) -> DataFrame:
    """Exact running total of ``value`` (1 per row: the rank) in (u, key) order per group, skew-safe.

    ``u`` must be uniform on (0, 1). Each group is split into ``buckets`` pieces on
    floor(u * B); piece totals come from one aggregation, and a row's running total is its
    running total inside the piece plus the totals of the group's earlier pieces. A group
    holding a third of all rows is thus ranked by B tasks, not one.
    """
    keys = _keys(by)
    val = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
    b = F.least(F.floor(F.col(u) * buckets).cast("int"), F.lit(buckets - 1))
    tagged = df.withColumn("__bucket", b).withColumn("__val", val.cast("long"))
    sizes = tagged.groupBy(*keys, "__bucket").agg(F.sum("__val").alias("__n"))
    wo = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(wo), F.lit(0))).drop("__n")
    j = null_safe_join(tagged, offsets, keys + ["__bucket"], "left")
    wi = Window.partitionBy(*[j[k] for k in keys], j["__bucket"]).orderBy(u, key).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return j.withColumn(out, (F.sum("__val").over(wi) + F.col("__off")).cast("long")).drop(
        "__bucket", "__off", "__val"
    )


def rank_by_uniform(df: DataFrame, by, u: str, key: str, out: str = "rank", buckets: int = 256) -> DataFrame:
    """Exact 1-based rank by (u, key) within each group, skew-safe (see running_total_by_uniform)."""
    return running_total_by_uniform(df, by, u, key, None, out, buckets)


def take_within_budget(df: DataFrame, by, u: str, key: str, size: str, budget: Column | str, out: str = "taken") -> DataFrame:
    """Flag the prefix, in (u, key) order, whose running size stays within the budget.

    Sizes are non-negative, so the running total only grows: the first row that would
    exceed the budget ends the prefix and no later row is taken (no skipping ahead).
    """
    bud = F.col(budget) if isinstance(budget, str) else budget
    run = running_total_by_uniform(df, by, u, key, size, "__run")
    return run.withColumn(out, F.col("__run") <= bud).drop("__run")


def new_ids(rows: DataFrame, existing_max: Column, u: str, key: str, out: str, buckets: int = 1024) -> DataFrame:
    """Consecutive fresh ids ``existing_max + 1 ...`` in (u, key) order.

    The order is spread over ``buckets`` window pieces, so numbering a large batch of
    clones is not a single-task global sort. ``existing_max`` is a column (usually from a
    broadcast one-row aggregate), so ids never collide with ids in use.
    """
    ranked = rank_by_uniform(rows, None, u, key, "__rank", buckets)
    return ranked.withColumn(out, (existing_max + F.col("__rank")).cast("long")).drop("__rank")


def global_rank(df: DataFrame, col: str, out: str = "rank", buckets: int = 256, by=None) -> DataFrame:
    """Exact 1-based rank by ``col`` (distinct within each group), without one-task sorts.

    Approximate quantiles of ``col`` give bucket boundaries (a few hundred scalars);
    sizes per (group, bucket) come from one aggregation; a row's rank is its position
    inside its (group, bucket) piece plus the sizes of the group's earlier buckets. The
    boundaries only shape the work, the ranks are exact, and a group holding a third of
    all rows is still ranked by many tasks.
    """
    keys = _keys(by)
    bounds = sorted(set(df.approxQuantile(col, [i / buckets for i in range(1, buckets)], 0.001)))
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    tagged = df.withColumn("__gb", F.size(F.filter(arr, lambda b: b < F.col(col).cast("double"))))
    sizes = tagged.groupBy(*keys, "__gb").agg(F.count(F.lit(1)).alias("__n"))
    wo = Window.partitionBy(*keys).orderBy("__gb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(wo), F.lit(0))).drop("__n")
    j = null_safe_join(tagged, offsets, [*keys, "__gb"], "left")
    wi = Window.partitionBy(*keys, "__gb").orderBy(col)
    return j.withColumn(out, (F.row_number().over(wi) + F.col("__off")).cast("long")).drop("__gb", "__off")


def running_total_by_order(
    df: DataFrame, by, order: str, key: str, value: str, out: str, ascending: bool = True,
    exclusive: bool = False, buckets: int = 256,
) -> DataFrame:
    """Exact running total of ``value`` per group in (order, key) order, without one-task windows.

    Global approximate quantiles of ``order`` cut it into pieces; one aggregation gives
    each (group, piece) total, a small window over those totals gives each piece's offset,
    and rows are summed inside their (group, piece) only. A group holding a third of all
    rows is therefore summed by as many tasks as it has pieces. Nulls of ``order`` sort
    first ascending and last descending, as in Spark. ``exclusive`` leaves a row's own
    value out (the total of the rows before it).
    """
    keys = _keys(by)
    o = F.col(order).cast("double")
    bounds = sorted(set(df.where(F.col(order).isNotNull()).approxQuantile(order, [i / buckets for i in range(1, buckets)], 0.001)))
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    piece = F.size(F.filter(arr, lambda b: b < o))
    if ascending:
        gb = F.when(o.isNull(), F.lit(-1)).otherwise(piece)
        inner = F.col(order).asc_nulls_first()
    else:
        gb = F.when(o.isNull(), F.lit(1)).otherwise(-piece)
        inner = F.col(order).desc_nulls_last()
    tagged = df.withColumn("__gb", gb).withColumn("__val", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    sizes = tagged.groupBy(*keys, "__gb").agg(F.sum("__val").alias("__n"))
    wo = Window.partitionBy(*keys).orderBy("__gb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(wo), F.lit(0.0))).drop("__n")
    j = null_safe_join(tagged, offsets, [*keys, "__gb"], "left")
    wi = Window.partitionBy(*[j[k] for k in keys], j["__gb"]).orderBy(inner, F.col(key).asc()).rowsBetween(Window.unboundedPreceding, 0)
    run = F.sum("__val").over(wi) + F.col("__off")
    if exclusive:
        run = run - F.col("__val")
    return j.withColumn(out, run).drop("__gb", "__off", "__val")


def lagged_trend(counts: DataFrame, key: str, year: str, value: str, lag: int = 2) -> DataFrame:
    """Change of ``value`` over ``lag`` years per key on a gap-free year grid.

    Missing (key, year) cells count as 0 once the key has appeared; the trend is null
    while no value ``lag`` years earlier exists. Windows run per key (many small groups).
    """
    span = counts.agg(F.min(year).alias("__y0"), F.max(year).alias("__y1"))
    keys = counts.groupBy(key).agg(F.min(year).alias("__first"))
    grid = keys.join(F.broadcast(span), F.lit(True)).select(key, "__first", F.explode(F.sequence("__y0", "__y1")).alias(year))
    grid = grid.where(F.col(year) >= F.col("__first")).drop("__first")
    g = grid.join(counts.select(key, year, value), [key, year], "left").fillna(0, subset=[value])
    w = Window.partitionBy(key).orderBy(year)
    prev = F.lag(value, lag).over(w)
    first = F.min(year).over(Window.partitionBy(key))
    return g.withColumn("trend", F.when(F.col(year) - F.lit(lag) >= first, F.col(value) - prev))

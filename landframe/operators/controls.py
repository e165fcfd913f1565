"""Matching control totals and placing rows: transitions, scaling, hot decks, repairs.

Operators that can miss a target return a report of (group, wanted, achieved) beside the
changed table, so shortfalls are visible instead of silent. All randomness is keyed
(``landframe.functions.keyed``), so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe.functions.keyed import cut_lineage, keyed_uniform
from landframe.operators.sampling import resample, sample_n, with_uniform
from landframe.operators.windows import _keys, new_ids, null_safe_join, rank_by_uniform, running_total_by_uniform


def max_id(df: DataFrame, key: str) -> DataFrame:
    """One-row frame with the largest id in use (0 if the table is empty)."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("__max_id"))


def clone_with_new_ids(clones: DataFrame, existing: DataFrame, key: str, seed: int, purpose: str, order_keys: Sequence[str]) -> DataFrame:
    """Give cloned rows consecutive ids above every id in ``existing``."""
    u = with_uniform(clones, seed, purpose, *order_keys, out="__cu")
    j = null_safe_join(u.withColumn("__ck", F.concat_ws("|", *[F.col(k).cast("string") for k in order_keys])), max_id(existing, key), [], "inner")
    return new_ids(j, F.col("__max_id"), "__cu", "__ck", key).drop("__cu", "__ck", "__max_id")


def match_totals(
    rows: DataFrame, controls: DataFrame, by: Sequence[str], total_col: str, seed: int, key: str, location: str = "building_id",
    purpose: str = "match_totals", keep_source: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Clone or remove rows so every control segment reaches its total.

    Segments above their total lose ``n - t`` uniformly drawn rows; segments below gain
    ``t - n`` clones of rows drawn with replacement, with new ids and no location (-1).
    Rows in no control segment are kept. Returns (table, report) where the report has
    wanted, before, achieved and short per control segment. With ``keep_source`` the
    table carries ``source_id``: the row a clone was copied from (null for originals).
    """
    keys = list(by)
    ctl = controls.select(*keys, F.col(total_col).cast("long").alias("__t"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    seg = cut_lineage(null_safe_join(ctl, counts, keys, "left").fillna(0, subset=["__n"]))
    # Only segments that shrink are ranked, and only those that grow are drawn from.
    known = null_safe_join(rows, F.broadcast(seg.select(*keys, "__t", "__n")), keys, "left")
    shrinks = F.coalesce(F.col("__n") > F.col("__t"), F.lit(False))
    ranked = rank_by_uniform(with_uniform(known.where(shrinks), seed, purpose + ":remove", key), keys, "__u", key, "__rank")
    left = ranked.where(F.col("__rank") > F.col("__n") - F.col("__t"))
    kept = known.where(~shrinks).select(*rows.columns).unionByName(left.select(*rows.columns))
    need = seg.where(F.col("__t") > F.col("__n")).select(*keys, (F.col("__t") - F.col("__n")).alias("__add"))
    drawn = resample(known.where("__n < __t").select(*rows.columns), need, keys, "__add", seed, key, purpose + ":clone")
    clones = drawn.select(*rows.columns, "draw").withColumnRenamed(key, "__source")
    clones = clone_with_new_ids(clones, rows, key, seed, purpose + ":ids", ["__source", "draw"])
    extra = ["__source"] if keep_source else []
    clones = clones.withColumn(location, F.lit(-1).cast(dict(rows.dtypes)[location])).select(*rows.columns, *extra)
    base = kept.select(*rows.columns)
    if keep_source:
        base = base.withColumn("__source", F.lit(None).cast(dict(rows.dtypes)[key]))
    out = base.unionByName(clones)
    if keep_source:
        out = out.withColumnRenamed("__source", "source_id")
    after = out.groupBy(*keys).agg(F.count(F.lit(1)).alias("__after"))
    rep = null_safe_join(seg, after, keys, "left").fillna(0, subset=["__after"])
    report = rep.select(
        *keys,
        F.col("__t").alias("wanted"),
        F.col("__n").cast("long").alias("before"),
        F.col("__after").cast("long").alias("achieved"),
        (F.col("__t") - F.col("__after")).cast("long").alias("short"),
    )
    return out, report


def grow_by_rate(rows: DataFrame, rate: float, seed: int, key: str, location: str = "building_id", purpose: str = "grow") -> DataFrame:
    """Grow or shrink a table to floor(n * (1 + rate)) rows; clones are flagged ``is_clone``."""
    n = rows.agg(F.count(F.lit(1)).alias("__n"), F.floor(F.count(F.lit(1)) * F.lit(1.0 + rate)).cast("long").alias("__target"))
    ranked = rank_by_uniform(with_uniform(rows, seed, purpose + ":remove", key), None, "__u", key, "__rank")
    tagged = null_safe_join(ranked, n, [], "inner")
    kept = tagged.where((F.col("__target") >= F.col("__n")) | (F.col("__rank") > F.col("__n") - F.col("__target")))
    kept = kept.select(*rows.columns).withColumn("is_clone", F.lit(False))
    need = n.select(F.greatest(F.col("__target") - F.col("__n"), F.lit(0)).alias("__add"))
    drawn = resample(rows, need, None, "__add", seed, key, purpose + ":clone")
    clones = drawn.select(*rows.columns, "draw").withColumnRenamed(key, "__source")
    clones = clone_with_new_ids(clones, rows, key, seed, purpose + ":ids", ["__source", "draw"])
    clones = clones.withColumn(location, F.lit(-1).cast(dict(rows.dtypes)[location])).select(*rows.columns).withColumn("is_clone", F.lit(True))
    return kept.unionByName(clones)


def scale_with_spared(
    rows: DataFrame, targets: DataFrame, by: str, spared: Column, seed: int, key: str, purpose: str = "scale"
) -> tuple[DataFrame, DataFrame]:
    """Scale rows per group to a target, sparing ``spared`` rows as far as possible.

    Removals take uniformly drawn unspared rows. If these are too few, all of them go and the
    group stays above its target; only a group without unspared rows loses spared ones.
    Additions clone rows of the same kind, drawn with replacement, with new ids at the same location. A group with no
    rows stays empty. Rows with a null group are kept as they are.
    """
    r = rows.withColumn("__spared", spared)
    g = r.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(~F.col("__spared")).alias("__others")
    )
    groups = g.select(by).unionByName(targets.select(by)).distinct()
    seg = groups.join(g, by, "left").join(targets.select(by, F.col("target").cast("long").alias("__t")), by, "left").fillna(
        0, subset=["__n", "__others", "__t"]
    )
    in_pool = F.when(F.col("__others") > 0, ~F.col("__spared")).otherwise(F.col("__spared"))
    tagged = r.join(seg, by, "left").withColumn("__pool", F.coalesce(in_pool, F.lit(False)))
    pool = tagged.where(F.col("__pool"))
    ranked = rank_by_uniform(with_uniform(pool, seed, purpose + ":remove", key), by, "__u", key, "__rank")
    removed = ranked.where((F.col("__n") > F.col("__t")) & (F.col("__rank") <= F.col("__n") - F.col("__t"))).select(key)
    kept = r.join(removed, key, "left_anti").drop("__spared")
    need = seg.where((F.col("__t") > F.col("__n")) & (F.col("__n") > 0)).select(by, (F.col("__t") - F.col("__n")).alias("__add"))
    drawn = resample(pool.select(*rows.columns), need, by, "__add", seed, key, purpose + ":clone")
    clones = drawn.select(*rows.columns, "draw").withColumnRenamed(key, "__source")
    clones = clone_with_new_ids(clones, rows, key, seed, purpose + ":ids", ["__source", "draw"]).select(*rows.columns)
    out = kept.select(*rows.columns).unionByName(clones)
    after = out.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("__after"))
    report = seg.join(after, by, "left").fillna(0, subset=["__after"]).select(
        by, F.col("__t").alias("target"), F.col("__n").cast("long").alias("before"), F.col("__after").cast("long").alias("after")
    )
    return out, report


def hot_deck(
    rows: DataFrame, recipient: Column, donor: Column, cell: Sequence[str], cols: Sequence[str], seed: int, key: str, purpose: str = "hot_deck"
) -> DataFrame:
    """Recipients take ``cols`` together from one uniformly drawn other donor of their cell.

    Donors of a cell are numbered 0..size-1; a recipient that is itself a donor (number c)
    draws from the other size - 1 and steps over c. No donor: values unchanged, donor null.
    """
    keys = list(cell)
    base = rows.withColumn("__rec", recipient).withColumn("__don", donor)
    donors = base.where(F.col("__don")).select(*keys, F.col(key).alias("__donor_id"), *[F.col(c).alias(f"__d_{c}") for c in cols])
    numbered = rank_by_uniform(with_uniform(donors, seed, purpose + ":number", "__donor_id"), keys, "__u", "__donor_id", "__idx")
    numbered = numbered.withColumn("__idx", F.col("__idx") - 1).drop("__u")
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    own = numbered.select(F.col("__donor_id").alias(key), F.col("__idx").alias("__c"))
    rec = base.where(F.col("__rec")).select(key, *keys)
    rec = null_safe_join(rec, sizes, keys, "left").join(own, key, "left")
    others = F.when(F.col("__c").isNotNull(), F.col("__size") - 1).otherwise(F.col("__size"))
    j = F.floor(keyed_uniform(seed, purpose, key) * others).cast("long")
    j = F.when(F.col("__c").isNotNull() & (j >= F.col("__c")), j + 1).otherwise(j)
    rec = rec.where(others > 0).withColumn("__idx", j)
    picked = null_safe_join(rec, numbered, [*keys, "__idx"], "inner").select(key, "__donor_id", *[f"__d_{c}" for c in cols])
    out = rows.join(picked, key, "left")
    return out.select(
        *[F.coalesce(F.col(f"__d_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in rows.columns],
        F.col("__donor_id").alias("donor_id"),
    )


def draw_locations(targets: DataFrame, candidates: DataFrame, by, seed: int, key: str, loc: str, purpose: str) -> DataFrame:
    """One uniformly drawn candidate location per target row of the same group (or none)."""
    keys = _keys(by)
    req = targets.select(key, *keys).withColumn("__one", F.lit(1))
    drawn = resample(candidates.select(*keys, F.col(loc).alias("__loc")), req, keys, "__one", seed, "__loc", purpose)
    return drawn.select(key, "__loc")


def release_placeholders(households: DataFrame, buildings: DataFrame, k: int, seed: int, purpose: str = "release") -> tuple[DataFrame, DataFrame]:
    """Unplace up to k households from placeholder buildings (sp_filter -2); report per building."""
    ph = buildings.where(F.col("sp_filter") == -2).select("building_id")
    inside = households.join(ph, "building_id", "left_semi")
    chosen = sample_n(inside, None, k, seed, "household_id", purpose).select("household_id", F.lit(True).alias("__out"))
    out = households.join(chosen, "household_id", "left").withColumn(
        "building_id", F.when(F.col("__out").isNotNull(), F.lit(-1).cast("long")).otherwise(F.col("building_id"))
    ).drop("__out")
    before = inside.groupBy("building_id").agg(F.count(F.lit(1)).alias("households_before"))
    after = out.join(ph, "building_id", "left_semi").groupBy("building_id").agg(F.count(F.lit(1)).alias("households_after"))
    report = ph.join(before, "building_id", "left").join(after, "building_id", "left").fillna(0, subset=["households_before", "households_after"])
    report = report.select(
        "building_id", F.col("households_before").cast("long"), F.col("households_after").cast("long"),
        F.col("households_after").cast("long").alias("units_after"),
    )
    return out, report


def interval_draws(draws: DataFrame, intervals: DataFrame, by, x: str, lo: str, hi: str, width: int = 64) -> DataFrame:
    """Join each draw position ``x`` to the interval [lo, hi) of its group that holds it.

    A range join made an equi-join: positions and intervals are bucketed by
    floor(position / width) and each interval is listed in every bucket it touches, so
    every draw meets only the few intervals of its own bucket.
    """
    keys = _keys(by)
    ib = intervals.where(F.col(hi) > F.col(lo)).withColumn(
        "__b", F.explode(F.sequence(F.floor(F.col(lo) / width).cast("long"), F.floor((F.col(hi) - 1) / width).cast("long")))
    )
    db = draws.withColumn("__b", F.floor(F.col(x) / width).cast("long"))
    j = null_safe_join(db, ib, [*keys, "__b"], "inner")
    return j.where((F.col(x) >= F.col(lo)) & (F.col(x) < F.col(hi))).drop("__b")


def draw_copies(rows: DataFrame, totals: DataFrame, by: Sequence[str], total: str, seed: int, key: str, purpose: str) -> DataFrame:
    """``by``, ``key`` and ``copies``: how often each row stays so that its group reaches its total.

    Groups above the total lose uniformly drawn rows (0 copies); in groups below it rows are
    drawn with replacement and stay once more for each draw. ``rows`` need only the keys.
    """
    keys = list(by)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    groups = cut_lineage(totals.select(*keys, F.col(total).cast("long").alias("__t")).join(counts, keys))
    # Only groups that shrink are ranked, and only those that grow are drawn from.
    known = rows.select(*keys, key).join(F.broadcast(groups), keys)
    ranked = rank_by_uniform(with_uniform(known.where("__n > __t"), seed, purpose + ":remove", *keys, key), keys, "__u", key, "__rank")
    once = F.when(F.col("__rank") <= F.col("__t"), F.lit(1)).otherwise(F.lit(0))
    need = groups.where(F.col("__t") > F.col("__n")).select(*keys, (F.col("__t") - F.col("__n")).alias("__add"))
    growing = known.where("__n < __t").select(*keys, key)
    drawn = resample(growing, need, keys, "__add", seed, key, purpose + ":clone")
    drawn = drawn.groupBy(*keys, key).agg(F.count(F.lit(1)).alias("__more"))
    grown = growing.join(drawn, [*keys, key], "left").select(*keys, key, (F.lit(1) + F.coalesce("__more", F.lit(0))).cast("long").alias("copies"))
    shrunk = ranked.select(*keys, key, once.cast("long").alias("copies"))
    same = known.where("__n = __t").select(*keys, key, F.lit(1).cast("long").alias("copies"))
    return grown.unionByName(shrunk).unionByName(same)


def choose_swaps(effects: DataFrame, gaps: DataFrame, row: str, donor: str, by: Sequence[str], seed: int, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Swaps of rows for donors that bring all groups nearer to their targets, none past it.

    ``effects`` has a line for each group that a swap changes, by ``change``; ``gaps`` has what each
    group still lacks (negative: has too many). In each round the swaps whose every change is
    wanted are put in random order, and those whose running changes fit all their gaps are made.
    The first of each order always fits, so the rounds end when no wanted swap is left. Returns
    the (row, donor) pairs, each row at most once, and the gaps that remain.
    """
    keys = list(by)
    effects = cut_lineage(with_uniform(effects, seed, purpose, row, donor))
    gaps, made = cut_lineage(gaps.select(*keys, "gap")), []
    while True:
        told = effects.join(gaps, keys)
        wanted = (F.signum("change") == F.signum("gap")) & (F.abs("change") <= F.abs("gap"))
        useful = told.groupBy(row, donor, "__u").agg(F.every(wanted).alias("all")).where("all")
        one = useful.groupBy(row).agg(F.min(F.struct("__u", donor)).alias("pick")).select(row, F.col(f"pick.{donor}").alias(donor))
        open_ = told.join(one, [row, donor]).withColumn("size", F.abs("change"))
        run = running_total_by_uniform(open_, keys, "__u", row, "size", "run")
        fits = run.groupBy(row, donor).agg(F.every(F.col("run") <= F.abs("gap")).alias("all")).where("all").select(row, donor)
        fits = cut_lineage(fits)
        if fits.isEmpty():
            break
        made.append(fits)
        moved = effects.join(fits, [row, donor]).groupBy(*keys).agg(F.sum("change").alias("moved"))
        gaps = cut_lineage(gaps.join(moved, keys, "left").select(*keys, (F.col("gap") - F.coalesce("moved", F.lit(0))).alias("gap")))
        effects = cut_lineage(effects.join(fits.select(row), row, "left_anti"))
    return reduce(DataFrame.unionByName, made, effects.select(row, donor).limit(0)), gaps

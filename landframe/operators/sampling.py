"""Exact-count sampling with keyed random numbers.

``DataFrame.sample`` and ``sampleBy`` give approximate counts that depend on partitioning,
so none of these uses them. Each row gets ``u = keyed_uniform(seed, purpose, key)``;
taking rows by rank of ``u`` inside a group gives exactly the requested count, and the
same seed gives the same rows on any cluster. Ranks come from the bucketed, skew-safe
``rank_by_uniform``, so a group holding a third of all rows is still ranked in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landframe.functions.keyed import cut_lineage, keyed_uniform
from landframe.operators.sets import expand
from landframe.operators.windows import _keys, null_safe_join, rank_by_uniform

#: So many rows of a group at most may be drawn in one task; Spark keeps no more of a group before the shuffle.
FEW = 1000


def with_uniform(df: DataFrame, seed: int, purpose: str, *keys: str | Column, out: str = "__u") -> DataFrame:
    return df.withColumn(out, keyed_uniform(seed, purpose, *keys))


def sample_n(df: DataFrame, by, n: int | Column | str, seed: int, key: str, purpose: str = "sample_n") -> DataFrame:
    """Exactly min(n, group size) distinct rows per group, uniformly without replacement.

    ``n`` may be a literal or a column (a per-group count joined onto the rows). For a small
    literal each task passes on only its first ``n`` rows of a group; the rows are the same.
    """
    if isinstance(n, int) and n <= FEW:
        drawn = with_uniform(df, seed, purpose, key)
        if not _keys(by):
            return drawn.orderBy("__u", key).limit(max(n, 0)).drop("__u")
        first = F.row_number().over(Window.partitionBy(*_keys(by)).orderBy("__u", key))
        return drawn.withColumn("__rank", first).where(F.col("__rank") <= n).drop("__u", "__rank")
    ranked = rank_by_uniform(with_uniform(df, seed, purpose, key), by, "__u", key, "__rank")
    limit = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    return ranked.where(F.col("__rank") <= limit).drop("__u", "__rank")


def sample_count_per_group(df: DataFrame, by, counts: DataFrame, count_col: str, seed: int, key: str, purpose: str) -> DataFrame:
    """Rows drawn without replacement per group, the count of each group given by a small table."""
    keys = _keys(by)
    j = null_safe_join(df, counts.select(*keys, F.col(count_col).alias("__want")), keys, "inner")
    return sample_n(j, keys, "__want", seed, key, purpose).drop("__want")


def resample(donors: DataFrame, requests: DataFrame, by, n_col: str, seed: int, donor_key: str, purpose: str = "resample") -> DataFrame:
    """``n`` uniform draws with replacement from each group's donors.

    Donors are numbered 0..size-1 inside their group; each request is expanded to one row
    per draw (in chunks, so a huge count does not sit in one task), and draw ``d`` takes
    donor ``floor(u_d * size)`` by an equi-join on (group, index). Groups without donors
    produce no rows. Output: the request columns, ``draw`` (1..n) and the donor's columns.
    """
    keys = _keys(by)
    numbered = rank_by_uniform(with_uniform(donors, seed, purpose + ":number", donor_key), keys, "__u", donor_key, "__idx")
    numbered = numbered.withColumn("__idx", F.col("__idx") - 1).drop("__u")
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    req = null_safe_join(requests.where(F.col(n_col) > 0), sizes, keys, "inner")
    draws = expand_large(req, n_col, "draw")
    req_key = [*keys, "draw"] + [c for c in requests.columns if c not in keys and c != n_col]
    draws = draws.withColumn(
        "__idx", F.floor(keyed_uniform(seed, purpose, *req_key) * F.col("__size")).cast("long")
    )
    return null_safe_join(draws, numbered, [*keys, "__idx"], "inner").drop("__idx", "__size")


def resample_few(donors: DataFrame, n: int, seed: int, donor_key: str, purpose: str = "resample", pieces: int = 4096) -> DataFrame:
    """``draw`` (1..n) and the donor's columns: the draws of ``resample`` for one request to all donors.

    Made for few draws from many donors. These are first counted by pieces of their random order,
    and only pieces that hold a drawn number are put in order, so most rows never travel.
    """
    if n > FEW:
        asked = donors.sparkSession.range(1).select(F.lit(int(n)).alias("__n"))
        return resample(donors, asked, None, "__n", seed, donor_key, purpose).select("draw", *donors.columns)
    numbered = with_uniform(donors, seed, purpose + ":number", donor_key).withColumn("__piece", F.floor(F.col("__u") * pieces).cast("int"))
    sizes = cut_lineage(numbered.groupBy("__piece").agg(F.count(F.lit(1)).alias("__n")))
    ends = sizes.select("__piece", F.sum("__n").over(Window.orderBy("__piece")).alias("__hi"), "__n").withColumn("__lo", F.col("__hi") - F.col("__n"))
    draws = donors.sparkSession.range(1, n + 1).select(F.col("id").alias("draw")).join(F.broadcast(sizes.agg(F.sum("__n").alias("__size"))), F.lit(True))
    draws = draws.withColumn("__idx", F.floor(keyed_uniform(seed, purpose, "draw") * F.col("__size")).cast("long"))
    hits = draws.join(F.broadcast(ends), (F.col("__idx") >= F.col("__lo")) & (F.col("__idx") < F.col("__hi"))).select("draw", "__idx", "__piece", "__lo")
    hits = cut_lineage(hits)
    near = numbered.join(F.broadcast(hits.select("__piece", "__lo").distinct()), "__piece")
    place = F.row_number().over(Window.partitionBy("__piece").orderBy("__u", donor_key))
    near = near.withColumn("__idx", F.col("__lo") + place - 1)
    return hits.select("draw", "__idx").join(near, "__idx").select("draw", *donors.columns)


def expand_large(df: DataFrame, count: str, out: str, chunk: int = 65536) -> DataFrame:
    """One row per unit of ``count`` (1..count), exploded in chunks spread over tasks."""
    n = F.col(count).cast("long")
    chunks = F.greatest(F.ceil(n / F.lit(chunk)), F.lit(0)).cast("int")
    c = expand(df.withColumn("__chunks", chunks), "__chunks", "__chunk").drop("__chunks")
    c = c.repartition(F.xxhash64(*[F.col(x) for x in df.columns], F.col("__chunk")))
    size = F.least(F.lit(chunk).cast("long"), n - (F.col("__chunk") - 1) * F.lit(chunk)).cast("int")
    e = expand(c.withColumn("__csize", size), "__csize", "__pos").drop("__csize")
    return e.withColumn(out, ((F.col("__chunk") - 1) * F.lit(chunk) + F.col("__pos")).cast("long")).drop("__chunk", "__pos")


def sample_weighted(df: DataFrame, by, n: int, weight: str, seed: int, key: str, purpose: str = "weighted", out: str = "draw_order") -> DataFrame:
    """Successive weighted draws without replacement: the n smallest ``-ln(u) / w`` per group.

    This is Efraimidis and Spirakis (2006): ordering by that key is distributed exactly as
    drawing one by one with probability proportional to weight. Rows with weight <= 0 are
    never drawn. ``n`` is a literal, so Spark keeps only n candidates per group on each
    task before the shuffle.
    """
    keys = _keys(by)
    w = F.col(weight).cast("double")
    k = -F.log(keyed_uniform(seed, purpose, key)) / w
    cand = df.where(w > 0).withColumn("__k", k)
    win = Window.partitionBy(*keys).orderBy("__k", key)
    return cand.withColumn(out, F.row_number().over(win)).where(F.col(out) <= n).drop("__k")


def draw_category(rows: DataFrame, dist: DataFrame, by, category: str, weight: str, seed: int, key: str, purpose: str = "category") -> DataFrame:
    """One weighted draw of a category per row from the small distribution of its group.

    The distribution becomes cumulative intervals [lo, hi) on (0, total); each row's
    ``u * total`` falls in exactly one. Rows whose group has no positive weight get null.
    """
    keys = _keys(by)
    d = dist.where(F.col(weight) > 0)
    w = Window.partitionBy(*keys).orderBy(category).rowsBetween(Window.unboundedPreceding, 0)
    cum = d.withColumn("__hi", F.sum(weight).over(w).cast("double")).withColumn("__lo", F.col("__hi") - F.col(weight).cast("double"))
    tot = d.groupBy(*keys).agg(F.sum(weight).cast("double").alias("__tot"))
    r = null_safe_join(rows.withColumn("__u", keyed_uniform(seed, purpose, key)), tot, keys, "left")
    r = r.withColumn("__x", F.col("__u") * F.col("__tot"))
    c = cum.select(*[F.col(k).alias(f"__c_{k}") for k in keys], F.col(category).alias("__cat"), "__lo", "__hi")
    cond = (r["__x"] >= c["__lo"]) & (r["__x"] < c["__hi"])
    for k in keys:
        cond = cond & r[k].eqNullSafe(c[f"__c_{k}"])
    out = r.join(F.broadcast(c), cond, "left")
    return out.withColumn(category, F.col("__cat")).drop("__u", "__tot", "__x", "__cat", "__lo", "__hi", *[f"__c_{k}" for k in keys])


def select_by_rate(rows: DataFrame, rate: Column | str, seed: int, key: str, purpose: str = "rate", out: str = "selected") -> DataFrame:
    """Flag each row independently with probability ``rate``."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return rows.withColumn(out, F.coalesce(keyed_uniform(seed, purpose, key) < r, F.lit(False)))


def sample_alternatives(
    choosers: DataFrame, pool: DataFrame, by, m: int, seed: int, chooser_key: str, alt_key: str, chosen_col: str, purpose: str = "alternatives"
) -> DataFrame:
    """Chosen alternative in slot 0 plus m - 1 others per chooser, with replacement, never the chosen.

    The pool of each group is numbered 0..size-1; the chosen alternative's number c is
    looked up, and slot s draws j = floor(u * (size - 1)), stepping over c (j >= c gives
    j + 1). If the chosen alternative is not in the pool, draws use the whole pool.
    """
    keys = _keys(by)
    numbered = rank_by_uniform(with_uniform(pool, seed, purpose + ":number", alt_key), keys, "__u", alt_key, "__idx")
    numbered = numbered.select(*keys, alt_key, (F.col("__idx") - 1).alias("__idx"))
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    own = numbered.select(*keys, F.col(alt_key).alias("__chosen"), F.col("__idx").alias("__c"))
    ch = choosers.select(chooser_key, *keys, F.col(chosen_col).alias("__chosen"))
    ch = null_safe_join(ch, sizes, keys, "left")
    ch = null_safe_join(ch, own, [*keys, "__chosen"], "left")
    slot0 = ch.select(chooser_key, *keys, F.lit(0).alias("slot"), F.col("__chosen").alias(alt_key), F.lit(True).alias("chosen"))
    others_n = F.when(F.col("__c").isNotNull(), F.col("__size") - 1).otherwise(F.coalesce(F.col("__size"), F.lit(0)))
    ch2 = ch.withColumn("__others", others_n).where(F.col("__others") > 0).withColumn("__slots", F.lit(m - 1))
    slots = expand(ch2, "__slots", "slot")
    j = F.floor(keyed_uniform(seed, purpose, chooser_key, "slot") * F.col("__others")).cast("long")
    j = F.when(F.col("__c").isNotNull() & (j >= F.col("__c")), j + 1).otherwise(j)
    drawn = null_safe_join(slots.withColumn("__idx", j).drop("__chosen"), numbered, [*keys, "__idx"], "inner")
    others = drawn.select(chooser_key, *keys, "slot", alt_key, F.lit(False).alias("chosen"))
    return slot0.unionByName(others)


def exact_share_count(n: Column, share: float) -> Column:
    """round_half_even(share * n) as an integer."""
    return F.bround(n.cast("double") * F.lit(share), 0).cast("long")

"""Location-choice model estimation per segment: sample, standardize, screen, prune, fit, eliminate.

Households are modelled per large area, jobs per (sector, large area). All segments are
fitted together: each Newton step is one Spark aggregation that returns a gradient and
an information matrix per segment, and only those small matrices reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.functions.keyed import cut_lineage
from landframe.operators import fitting, sampling
from landframe.operators.windows import standardize
from landframe.plans._io import output_folder, tables
from landframe.plans.transitions import choice_sample
from landframe.sources.published import publish, published

SEED = 271828
HOUSEHOLD_TERMS = ("ln_units", "stories", "age", "ln_land_area", "ln_price", "ln_income_x_ln_price", "persons_x_ln_units")
JOB_TERMS = ("ln_nonres_sqft", "stories", "age", "ln_land_area", "ln_price_nonres", "ln_units")
SCREEN_TOP = 5
L2 = 1.0


def _ln1p(c: str) -> F.Column:
    return F.log1p(F.greatest(fitting.clean_feature(c), F.lit(0.0)))


def building_features(buildings: DataFrame, year: int = 2020) -> DataFrame:
    age = F.when(F.col("year_built").isNull() | (F.col("year_built") == 0), F.lit(0)).otherwise(F.lit(year) - F.col("year_built"))
    return buildings.select(
        "building_id",
        _ln1p("residential_units").alias("ln_units"),
        fitting.clean_feature("stories").alias("stories"),
        age.cast("double").alias("age"),
        _ln1p("land_area").alias("ln_land_area"),
        _ln1p("sqft_price_res").alias("ln_price"),
        _ln1p("sqft_price_nonres").alias("ln_price_nonres"),
        _ln1p("non_residential_sqft").alias("ln_nonres_sqft"),
    )


def _scaled(terms: Sequence[str]) -> list[F.Column]:
    """Standardized terms under their names, and the terms as they were."""
    return [F.col(f"z_{t}").alias(t) for t in terms] + [F.col(t).alias(f"raw_{t}") for t in terms]


def household_design(spark: SparkSession, root: str, per_area: int = 1000, alternatives: int = 50, seed: int = SEED) -> DataFrame:
    """Sampled households with their chosen and 49 sampled buildings, features standardized per area."""
    h, b = tables(spark, root, "households", "buildings")
    pairs = choice_sample(spark, root, per_area, alternatives, seed=seed).withColumnRenamed("large_area_id", "segment")
    pairs = pairs.where(F.col("segment").isNotNull())
    hh = h.select("household_id", F.log1p(F.greatest(F.col("income"), F.lit(0)).cast("double")).alias("ln_income"),
                  F.coalesce(F.col("persons"), F.lit(0)).cast("double").alias("persons"))
    d = pairs.join(building_features(b), "building_id").join(hh, "household_id")
    d = d.withColumn("ln_income_x_ln_price", F.col("ln_income") * F.col("ln_price")).withColumn(
        "persons_x_ln_units", F.col("persons") * F.col("ln_units")
    )
    d = d.select(F.col("segment").cast("long").alias("segment"), F.col("household_id").alias("chooser"), "building_id", "chosen", *HOUSEHOLD_TERMS)
    z = standardize(d, list(HOUSEHOLD_TERMS), "segment", ddof=1, prefix="z_")
    z = z.select("segment", "chooser", "building_id", "chosen", *_scaled(HOUSEHOLD_TERMS))
    # Dealt by chooser, as the fit needs each chooser's alternatives together.
    return cut_lineage(z.repartition("segment", "chooser"))


def job_design(spark: SparkSession, root: str, per_segment: int = 200, alternatives: int = 20, seed: int = SEED) -> DataFrame:
    """Sampled placed jobs per (sector, area) with their building and sampled workplaces of the area."""
    j, b, p = tables(spark, root, "jobs", "buildings", "parcels")
    area = b.select("building_id", "parcel_id", "non_residential_sqft", "sp_filter").join(p.select("parcel_id", "large_area_id"), "parcel_id")
    pool = area.where((F.col("non_residential_sqft") > 0) & (F.col("sp_filter") != -1) & F.col("large_area_id").isNotNull())
    pool = pool.select("building_id", "large_area_id")
    jobs = j.dropDuplicates(["job_id"]).select("job_id", "building_id", "sector_id").join(pool, "building_id", "inner").select(
        "job_id", "building_id", (F.col("sector_id").cast("long") * 100000 + F.col("large_area_id")).alias("segment"), "large_area_id"
    )
    ch = sampling.sample_n(jobs, "segment", per_segment, seed, "job_id", "job_choosers")
    pairs = sampling.sample_alternatives(ch, pool, "large_area_id", alternatives, seed, "job_id", "building_id", "building_id", "job_alternatives")
    pairs = pairs.join(ch.select("job_id", "segment"), "job_id")
    d = pairs.join(building_features(b), "building_id").select(
        "segment", F.col("job_id").alias("chooser"), "building_id", "chosen", *JOB_TERMS
    )
    z = standardize(d, list(JOB_TERMS), "segment", ddof=1, prefix="z_")
    z = z.select("segment", "chooser", "building_id", "chosen", *_scaled(JOB_TERMS))
    return cut_lineage(z.repartition("segment", "chooser"))


def _variable_masks(design: DataFrame, terms) -> tuple[list, dict]:
    """Segments and, per segment, which terms vary (constant terms are useless there)."""
    stats = design.groupBy("segment").agg(*[(F.max(t) - F.min(t)).alias(t) for t in terms]).collect()
    segs = sorted(r["segment"] for r in stats)
    masks = {r["segment"]: [bool((r[t] or 0.0) > 1e-12) for t in terms] for r in stats}
    return segs, masks


def _rank_terms(betas: dict, segs, masks: dict, k: int) -> dict:
    """Per segment: varying term indices by decreasing |screening coefficient|, then index."""
    return {s: sorted((i for i in range(k) if masks[s][i]), key=lambda i: (-abs(betas[s][i]), i)) for s in segs}


def screen(design: DataFrame, choosers: DataFrame, terms, top: int = SCREEN_TOP, l2: float = L2) -> tuple[list, dict, dict]:
    """Rank terms per segment by |coef| of a penalized chosen-versus-not logit without intercept."""
    segs, masks = _variable_masks(design, terms)
    k = len(terms)
    betas, _ = fitting.newton_grouped(lambda b: fitting.summed_stats(choosers, k, b, fitting.binary_stats, l2), segs, k, masks)
    ranked = _rank_terms(betas, segs, masks, k)
    chosen = {s: [i in ranked[s][:top] for i in range(k)] for s in segs}
    return segs, ranked, {"betas": betas, "chosen": chosen}


def _collinear_mask(n: float, sums: np.ndarray, products: np.ndarray, order: list, terms, top: int, limit: float) -> list:
    """Top terms of ``order`` after replacing members of nearly collinear pairs, as a mask."""
    k = len(terms)
    cov = products / n - np.outer(sums, sums) / n**2
    d = np.sqrt(np.maximum(np.diag(cov), 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = np.nan_to_num(cov / np.outer(d, d), nan=0.0)
    sub = corr[np.ix_(order, order)] if order else corr[:0, :0]
    keep = fitting.prune_collinear([terms[i] for i in order], sub, top, limit)
    picked = {order[i] for i in keep}
    return [i in picked for i in range(k)]


def prune_per_segment(design: DataFrame, terms, segs, ranked, top: int = SCREEN_TOP, limit: float = 0.99) -> dict:
    """Per segment: the top terms after replacing members of nearly collinear pairs."""
    k = len(terms)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(t).alias(f"s{i}") for i, t in enumerate(terms)]
    aggs += [F.sum(F.col(terms[i]) * F.col(terms[j])).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    masks = {}
    for r in design.groupBy("segment").agg(*aggs).collect():
        sums = np.array([r[f"s{i}"] or 0.0 for i in range(k)])
        prod = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                prod[i, j] = prod[j, i] = r[f"p{i}_{j}"] or 0.0
        masks[r["segment"]] = _collinear_mask(float(r["n"]), sums, prod, ranked.get(r["segment"], []), terms, top, limit)
    for sgm in segs:
        masks.setdefault(sgm, [False] * k)
    return masks


def fit_and_eliminate(stats_fn, terms, segs, masks, p_limit: float = 0.1, min_terms: int = 2) -> tuple[list, list]:
    """Conditional logit per segment; while more than ``min_terms`` remain and the least
    significant term has p above ``p_limit`` (or undefined), it is dropped and all such
    segments are refitted together. ``stats_fn(betas)`` gives the per-segment statistics.
    Returns (coefficient rows, dropped rows)."""
    k = len(terms)
    masks = {s: list(m) for s, m in masks.items()}
    dropped = []
    rnd = 0
    betas = None
    while True:
        betas, st = fitting.newton_grouped(stats_fn, segs, k, masks, start=betas)
        rows = fitting.coefficient_rows(segs, terms, masks, betas, st)
        changed = False
        for s in segs:
            mine = [r for r in rows if r[0] == s]
            if len(mine) <= min_terms:
                continue
            worst = max(mine, key=lambda r: (float("inf") if r[4] != r[4] else r[4]))
            if worst[4] != worst[4] or worst[4] > p_limit:
                masks[s][terms.index(worst[1])] = False
                dropped.append((s, worst[1], worst[4], rnd))
                changed = True
        rnd += 1
        if not changed:
            return rows, dropped


COEF_SCHEMA = "segment long, term string, coef double, std_err double, p_value double, rho2_adj double, choosers long"
# One table for every estimation result: fitted terms ("coef"), terms dropped by the
# elimination ("dropped", with its round) and screening ranks ("screen").
RESULT_SCHEMA = (
    "segment long, kind string, term string, coef double, std_err double, p_value double, rho2_adj double, "
    "choosers long, rank int, dropped_round int"
)
RESULT_COLUMNS = [f.split()[0] for f in RESULT_SCHEMA.split(", ")]


def _result_rows(mode: str, rows: list, dropped: list, ranked: dict, betas: dict, terms) -> list:
    if mode == "screen":
        return [(s, "screen", terms[i], float(betas[s][i]), None, None, None, None, pos + 1, None)
                for s, order in ranked.items() for pos, i in enumerate(order)]
    out = [(r[0], "coef", r[1], r[2], r[3], r[4], r[5], r[6], None, None) for r in rows]
    out += [(s, "dropped", t, None, None, p, None, None, None, rnd) for s, t, p, rnd in dropped]
    return out


def estimate(design: DataFrame, terms, mode: str = "estimate") -> DataFrame:
    """Estimation results per segment (``RESULT_SCHEMA``).

    ``mode`` is "screen" (rank terms by a penalized screening fit), "eliminate" (fit all
    varying terms, then backward elimination) or "estimate" (screen, prune collinear
    terms, then eliminate). Every Newton step is one Spark job for all segments at once,
    and only a k-by-k matrix for each segment reaches the driver.
    """
    terms = list(terms)
    choosers = fitting.pack_choosers(design, terms)
    ranked, betas, rows, dropped = {}, {}, [], []
    if mode in ("screen", "estimate"):
        segs, ranked, info = screen(design, choosers, terms)
        betas = info["betas"]
        masks = prune_per_segment(design, terms, segs, ranked) if mode == "estimate" else None
    else:
        segs, masks = _variable_masks(design, terms)
    if mode != "screen":
        def stats(b):
            return fitting.summed_stats(choosers, len(terms), b, fitting.clogit_stats)

        rows, dropped = fit_and_eliminate(stats, terms, segs, masks)
    return design.sparkSession.createDataFrame(_result_rows(mode, rows, dropped, ranked, betas, terms), RESULT_SCHEMA)


def _coefficients(results: DataFrame) -> DataFrame:
    return results.where(F.col("kind") == "coef").select(*[f.split()[0] for f in COEF_SCHEMA.split(", ")])


def _store(spark: SparkSession, root: str, kind: str) -> str:
    """Where the fitted models of one kind for the tables in ``root`` are kept."""
    return f"{output_folder(spark)}/location_models/{kind}-{crc32(root.encode()):08x}"


def fit_and_store(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Fit the location models of ``kind`` (households or jobs), one for each segment, and make them the current ones.

    ``scale`` is the deviation by which a term was divided for the fit.
    """
    make, terms = {"households": (household_design, HOUSEHOLD_TERMS), "jobs": (job_design, JOB_TERMS)}[kind]
    design = make(spark, root)
    spread = design.groupBy("segment").agg(*[F.stddev_samp(f"raw_{t}").alias(t) for t in terms])
    scales = spread.unpivot("segment", list(terms), "term", "scale")
    return publish(_coefficients(estimate(design, terms)).join(scales, ["segment", "term"]), _store(spark, root, kind))


def location_models(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The stored location models of ``kind``; they are fitted only if none are stored yet."""
    stored = published(spark, _store(spark, root, kind))
    return fit_and_store(spark, root, kind) if stored is None else stored


def household_location_choice_estimation(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store household location-choice models: terms and coefficients per large area."""
    return fit_and_store(spark, root, "households")


def job_location_choice_estimation(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store job location-choice models per (sector, large area); segment = sector * 100000 + area."""
    return fit_and_store(spark, root, "jobs")


def screen_choice_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per large area: candidate household terms ranked by the penalized screening fit."""
    res = estimate(household_design(spark, root), HOUSEHOLD_TERMS, "screen")
    return res.select("segment", "term", F.col("coef").alias("screen_coef"), "rank")


def eliminate_terms(spark: SparkSession, root: str) -> DataFrame:
    """Household model terms per area after backward elimination on p > 0.1, with dropped terms listed."""
    res = estimate(household_design(spark, root), HOUSEHOLD_TERMS, "eliminate")
    return res.where(F.col("kind").isin("coef", "dropped")).select(
        "segment", "term", "coef", "p_value", (F.col("kind") == "coef").alias("kept"), "dropped_round"
    )


def model_term_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many stored household and job location models use each term, most used first."""
    h = location_models(spark, root, "households").select("term", F.lit("households").alias("model"), "segment")
    j = location_models(spark, root, "jobs").select("term", F.lit("jobs").alias("model"), "segment")
    u = h.unionByName(j)
    return u.groupBy("term").agg(F.countDistinct("model", "segment").alias("models")).orderBy(F.desc("models"), "term")

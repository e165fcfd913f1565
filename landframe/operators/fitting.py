"""Model fitting and scoring: price regressions and logit location-choice models.

Every pass over rows is a Spark aggregation. What reaches the driver is only k-by-k
statistics (k model terms) per segment, which Newton or coordinate-descent steps use to
update coefficients; coefficients go back to the executors as a small broadcast table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landframe.functions.columns import is_non_finite
from landframe.functions.keyed import cut_lineage
from landframe.operators.windows import global_rank

RESIDENTIAL_TYPES = (81, 82, 83, 84)


def price_training_rows(buildings: DataFrame, parcels: DataFrame, lo: float = 1.0, hi: float = 650.0) -> DataFrame:
    """Rows per price segment (``hedonic_id = area * 100 + type``) with label ln(1 + price).

    Residential types use the residential price and units; others the non-residential
    price and floor area. Kept: size above 0 and price strictly inside (lo, hi).
    """
    p = parcels.select("parcel_id", "large_area_id").where(F.col("large_area_id").isNotNull())
    bp = buildings.join(p, "parcel_id", "inner")
    res = F.col("building_type_id").isin(*RESIDENTIAL_TYPES)
    price = F.when(res, F.col("sqft_price_res")).otherwise(F.col("sqft_price_nonres"))
    size = F.when(res, F.col("residential_units")).otherwise(F.col("non_residential_sqft"))
    ok = price.isNotNull() & ~is_non_finite(price) & (price > lo) & (price < hi) & (size > 0)
    return bp.where(ok).select(
        "*",
        (F.col("large_area_id") * 100 + F.col("building_type_id")).cast("int").alias("hedonic_id"),
        F.log(F.lit(1.0) + price).alias("label"),
    )


def clean_feature(c: str) -> Column:
    """A feature as a double with null, NaN and infinities made 0."""
    x = F.col(c).cast("double")
    return F.when(x.isNull() | is_non_finite(x), F.lit(0.0)).otherwise(x)


# ---------------------------------------------------------------------------
# Lasso per segment: one Gram-matrix aggregation, coordinate descent on the driver
# ---------------------------------------------------------------------------

def lasso_alpha(n: int) -> float:
    """Penalty by segment size: 2 up to 50 rows, 0.8 up to 100, else 0.3."""
    return 2.0 if n <= 50 else (0.8 if n <= 100 else 0.3)


def segment_moments(df: DataFrame, by: str, label: str, features: Sequence[str]) -> DataFrame:
    """Per segment: n, sums of x and y, and the cross products X'X and X'y (one pass)."""
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy"), F.sum(F.col(label) * F.col(label)).alias("syy")]
    aggs += [F.sum(f).alias(f"sx{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(f) * F.col(label)).alias(f"sxy{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"sxx{i}_{j}") for i in range(k) for j in range(i, k)]
    return df.groupBy(by).agg(*aggs)


def lasso_from_moments(m: Mapping, k: int, alpha: float, iters: int = 20000, tol: float = 1e-12) -> tuple[float, np.ndarray]:
    """Coordinate descent for (1/2n)||y - b0 - Xb||^2 + alpha |b|_1 from sufficient statistics."""
    n = float(m["n"])
    sx = np.array([m[f"sx{i}"] for i in range(k)], dtype=float)
    sxy = np.array([m[f"sxy{i}"] for i in range(k)], dtype=float)
    xx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = m[f"sxx{i}_{j}"]
    sy = float(m["sy"])
    mx, my = sx / n, sy / n
    c = xx / n - np.outer(mx, mx)
    r = sxy / n - mx * my
    b = np.zeros(k)
    for _ in range(iters):
        delta = 0.0
        for j in range(k):
            if c[j, j] <= 0:
                b[j] = 0.0
                continue
            rho = r[j] - c[j] @ b + c[j, j] * b[j]
            new = math.copysign(max(abs(rho) - alpha, 0.0), rho) / c[j, j]
            delta = max(delta, abs(new - b[j]) * max(1.0, math.sqrt(c[j, j])))
            b[j] = new
        if delta < tol:
            break
    b0 = my - mx @ b
    return b0, b


def fit_lasso(df: DataFrame, by: str, label: str, features: Sequence[str], min_rows: int = 2) -> tuple[DataFrame, DataFrame]:
    """One lasso per segment with intercept on unscaled features.

    Returns (coefficients, skipped): coefficient rows (segment, term, coef, r2, n) for the
    intercept and every non-zero term, and segments with fewer than ``min_rows`` rows.
    Only k*(k+3)/2 sums per segment reach the driver; r2 is then one more pass.
    """
    k = len(features)
    data = df.select(by, F.col(label).cast("double").alias(label), *[clean_feature(f).alias(f) for f in features])
    moments = segment_moments(data, by, label, features).collect()
    spark = df.sparkSession
    rows, skipped = [], []
    for m in moments:
        n = int(m["n"])
        if n < min_rows:
            skipped.append((m[by], n))
            continue
        b0, b = lasso_from_moments(m.asDict(), k, lasso_alpha(n))
        rows.append((m[by], "intercept", float(b0)))
        rows += [(m[by], features[j], float(b[j])) for j in range(k) if b[j] != 0.0]
    dtype = dict(df.dtypes)[by]
    coefs = spark.createDataFrame(rows, f"{by} {dtype}, term string, coef double")
    skipped_df = spark.createDataFrame(skipped, f"{by} {dtype}, n long")
    wide = coefs.groupBy(by).pivot("term", ["intercept", *features]).agg(F.first("coef")).fillna(0.0)
    pred = F.col("__b_intercept")
    for f in features:
        pred = pred + F.col(f) * F.col(f"__b_{f}")
    scored = data.join(F.broadcast(wide.select(by, *[F.col(t).alias(f"__b_{t}") for t in ["intercept", *features]])), by)
    stats = scored.withColumn("__pred", pred).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(label) - F.col("__pred")) ** 2).alias("sse"),
        (F.sum(F.col(label) ** 2) - F.sum(label) ** 2 / F.count(F.lit(1))).alias("sst"),
    ).select(by, "n", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).otherwise(F.lit(1.0)).alias("r2"))
    return coefs.join(stats, by).select(by, "term", "coef", "r2", "n"), skipped_df


def lasso_objective(df: DataFrame, by: str, label: str, features: Sequence[str], coefs: DataFrame) -> DataFrame:
    """The lasso objective per segment at given coefficients (for checking optimality)."""
    wide = coefs.groupBy(by).pivot("term", ["intercept", *features]).agg(F.first("coef")).fillna(0.0)
    data = df.select(by, F.col(label).cast("double").alias(label), *[clean_feature(f).alias(f) for f in features])
    j = data.join(wide.select(by, *[F.col(t).alias(f"__b_{t}") for t in ["intercept", *features]]), by)
    pred = F.col("__b_intercept")
    for f in features:
        pred = pred + F.col(f) * F.col(f"__b_{f}")
    n = F.count(F.lit(1))
    pen = sum((F.abs(F.first(f"__b_{f}")) for f in features), F.lit(0.0))
    return j.groupBy(by).agg((F.sum((F.col(label) - pred) ** 2) / (2 * n)).alias("loss"), pen.alias("l1")).select(
        by, "loss", "l1"
    )


# ---------------------------------------------------------------------------
# Location choice: chooser-alternative pairs, logit probabilities, fitting, scores
# ---------------------------------------------------------------------------

def neighbour_pairs(households: DataFrame, buildings: DataFrame, k: int = 5) -> DataFrame:
    """Each placed household with its own building and the next k - 1 in building_id order.

    Buildings are ranked once with an exact, bucketed global rank; neighbours wrap from
    the largest id to the smallest. They are found for buildings, so households travel once
    and not for each alternative. Output: household_id, income, building_id, chosen, slot and
    the other columns of ``buildings``.
    """
    ranked = global_rank(buildings.select("building_id"), "building_id", "__r")
    total = ranked.agg(F.count(F.lit(1)).alias("__total"))
    slots = ranked.withColumnRenamed("building_id", "__own").join(F.broadcast(total), F.lit(True))
    slots = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("slot"))
    slots = slots.withColumn("__r", F.pmod(F.col("__r") - 1 + F.col("slot"), F.col("__total")) + 1).drop("__total")
    near = slots.join(ranked, "__r").drop("__r").join(buildings, "building_id")
    pairs = households.select("household_id", "income", F.col("building_id").alias("__own")).join(near, "__own")
    traits = [c for c in buildings.columns if c != "building_id"]
    return pairs.select("household_id", "income", "building_id", (F.col("slot") == 0).alias("chosen"), "slot", *traits)


def logit_probabilities(pairs: DataFrame, chooser: str, utility: Column, available: Column) -> DataFrame:
    """Softmax of utility per chooser over available pairs, with the maximum subtracted.

    Unavailable pairs get probability 0; a chooser with no available pair gets all 0.
    """
    w = Window.partitionBy(chooser)
    x = pairs.withColumn("utility", utility).withColumn("__avail", F.coalesce(available, F.lit(False)))
    x = x.withColumn("__m", F.max(F.when(F.col("__avail"), F.col("utility"))).over(w))
    x = x.withColumn("__e", F.when(F.col("__avail"), F.exp(F.col("utility") - F.col("__m"))).otherwise(F.lit(0.0)))
    x = x.withColumn("probability", F.coalesce(F.col("__e") / F.sum("__e").over(w), F.lit(0.0)))
    return x.drop("__m", "__e")


def _choice_sums(design: DataFrame, chooser: str, terms: Sequence[str], beta: Sequence[float]) -> DataFrame:
    """Per chooser: utility of the chosen pair, and sum of e, e*x_k, e*x_k*x_l over available pairs.

    Utilities are shifted by the chooser's maximum, so exponentials never overflow.
    """
    k = len(terms)
    u = sum((F.lit(float(b)) * F.col(t) for b, t in zip(beta, terms)), F.lit(0.0))
    d = design.withColumn("__u", u)
    w = Window.partitionBy(chooser)
    d = d.withColumn("__m", F.max("__u").over(w)).withColumn("__e", F.exp(F.col("__u") - F.col("__m")))
    aggs = [
        F.sum(F.when(F.col("chosen"), F.col("__u") - F.col("__m"))).alias("uc"),
        F.sum("__e").alias("s0"),
        F.count(F.lit(1)).alias("na"),
    ]
    aggs += [F.sum(F.when(F.col("chosen"), F.col(t))).alias(f"xc{i}") for i, t in enumerate(terms)]
    aggs += [F.sum(F.col("__e") * F.col(t)).alias(f"s1_{i}") for i, t in enumerate(terms)]
    aggs += [F.sum(F.col("__e") * F.col(terms[i]) * F.col(terms[j])).alias(f"s2_{i}_{j}") for i in range(k) for j in range(i, k)]
    return d.groupBy(chooser).agg(*aggs)


def loglik_stats(design: DataFrame, chooser: str, terms: Sequence[str], beta: Sequence[float]) -> dict:
    """Log-likelihood, gradient and Hessian of a conditional logit, summed over choosers in Spark.

    ``design`` holds only available pairs, one chosen per chooser, and the term columns.
    """
    k = len(terms)
    per = _choice_sums(design, chooser, terms, beta)
    ll = F.col("uc") - F.log("s0")
    aggs = [F.count(F.lit(1)).alias("choosers"), F.sum(ll).alias("ll"), F.sum(F.log(F.col("na").cast("double"))).alias("ll0")]
    aggs += [F.sum(F.col(f"xc{i}") - F.col(f"s1_{i}") / F.col("s0")).alias(f"g{i}") for i in range(k)]
    aggs += [
        F.sum(F.col(f"s2_{i}_{j}") / F.col("s0") - F.col(f"s1_{i}") * F.col(f"s1_{j}") / (F.col("s0") * F.col("s0"))).alias(f"h{i}_{j}")
        for i in range(k) for j in range(i, k)
    ]
    r = per.agg(*aggs).first().asDict()
    g = np.array([r[f"g{i}"] or 0.0 for i in range(k)])
    info = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            info[i, j] = info[j, i] = r[f"h{i}_{j}"] or 0.0
    return {"choosers": int(r["choosers"]), "ll": float(r["ll"] or 0.0), "ll0": -float(r["ll0"] or 0.0), "grad": g, "info": info}


def fit_conditional_logit(design: DataFrame, chooser: str, terms: Sequence[str], max_iter: int = 50, tol: float = 1e-10) -> dict:
    """Maximum-likelihood conditional logit without constant (McFadden 1973) by Newton steps.

    Each step is one Spark aggregation of the gradient and observed information; the
    k-by-k solve is done on the driver with step halving if the likelihood drops.
    Returns coefficients, standard errors, p-values, log-likelihoods and adjusted rho^2.
    """
    design = cut_lineage(design)
    beta = np.zeros(len(terms))
    st = loglik_stats(design, chooser, terms, beta)
    ll0 = st["ll0"]
    for _ in range(max_iter):
        try:
            step = np.linalg.solve(st["info"], st["grad"])
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(st["info"], st["grad"], rcond=None)[0]
        t = 1.0
        while True:
            cand = beta + t * step
            nst = loglik_stats(design, chooser, terms, cand)
            if nst["ll"] >= st["ll"] - 1e-12 or t < 1e-6:
                break
            t /= 2
        beta, st = cand, nst
        if np.linalg.norm(st["grad"]) <= tol * max(st["choosers"], 1) or np.max(np.abs(t * step)) < 1e-12:
            break
    cov = np.linalg.pinv(st["info"])
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    z = np.divide(beta, se, out=np.full_like(beta, np.nan), where=se > 0)
    pv = np.array([math.erfc(abs(v) / math.sqrt(2.0)) if not math.isnan(v) else float("nan") for v in z])
    ll = st["ll"]
    rho2_adj = 1.0 - (ll - len(terms)) / ll0 if ll0 != 0 else float("nan")
    return {"terms": list(terms), "coef": beta, "std_err": se, "p_value": pv, "ll": ll, "ll0": ll0, "rho2_adj": rho2_adj,
            "grad": st["grad"], "choosers": st["choosers"]}


def predict_prices(buildings: DataFrame, parcels: DataFrame, coefs: DataFrame, lo: float = 1.0, hi: float = 700.0) -> DataFrame:
    """Score buildings with a stored per-segment linear model: price = exp(score) clamped to [lo, hi].

    ``coefs`` is long (hedonic_id, term, coef) with an 'intercept' term; null features
    count as 0. Buildings of segments without a model keep their residential price, a
    non-finite kept price becoming null. ``predicted`` flags scored buildings.
    """
    terms = [r.term for r in coefs.select("term").distinct().collect() if r.term != "intercept"]
    wide = coefs.groupBy("hedonic_id").pivot("term", ["intercept", *terms]).agg(F.first("coef")).fillna(0.0)
    p = parcels.select("parcel_id", "large_area_id")
    b = buildings.join(p, "parcel_id", "left").withColumn("hedonic_id", (F.col("large_area_id") * 100 + F.col("building_type_id")).cast("int"))
    j = b.join(F.broadcast(wide.select("hedonic_id", *[F.col(t).alias(f"__c_{t}") for t in ["intercept", *terms]]).withColumn("__m", F.lit(True))), "hedonic_id", "left")
    score = F.col("__c_intercept")
    for t in terms:
        score = score + F.coalesce(F.col(t).cast("double"), F.lit(0.0)) * F.col(f"__c_{t}")
    pred = F.least(F.greatest(F.exp(score), F.lit(lo)), F.lit(hi))
    kept = F.when(~is_non_finite("sqft_price_res"), F.col("sqft_price_res"))
    return j.select("building_id", F.when(F.col("__m").isNotNull(), pred).otherwise(kept).alias("price_out"), F.col("__m").isNotNull().alias("predicted"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Pearson correlations of ``cols`` from one aggregation of sums and cross products."""
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    r = df.agg(*aggs).first().asDict()
    n = float(r["n"])
    s = np.array([r[f"s{i}"] or 0.0 for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = (r[f"p{i}_{j}"] or 0.0) / n - s[i] * s[j] / (n * n)
    d = np.sqrt(np.maximum(np.diag(cov), 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = cov / np.outer(d, d)
    return np.nan_to_num(corr, nan=0.0)


def prune_collinear(ranked: Sequence[str], corr: np.ndarray, k: int, limit: float = 0.99) -> list[int]:
    """Indices of the k selected features after replacing members of collinear pairs.

    While some selected pair has signed correlation above ``limit``, the higher-ranked
    member of the first such pair (in rank order) is dropped and the next unused feature
    is admitted; the loop stops when no unused feature is left.
    """
    selected = list(range(min(k, len(ranked))))
    nxt = len(selected)
    while True:
        pair = next(((a, b) for ia, a in enumerate(selected) for b in selected[ia + 1:] if corr[a, b] > limit), None)
        if pair is None or nxt >= len(ranked):
            return selected
        selected.remove(pair[0])
        selected.append(nxt)
        selected.sort()
        nxt += 1


# ---------------------------------------------------------------------------
# Grouped fitting: every segment's gradient and Hessian in one aggregation per step
# ---------------------------------------------------------------------------

def clogit_stats(x: np.ndarray, chosen: np.ndarray, starts: np.ndarray, beta: np.ndarray) -> dict:
    """Conditional-logit statistics of some choosers, whose rows stand together.

    ``starts`` are the first row of each chooser. Choosers without a chosen row add to the information but not to the likelihood or
    the gradient.
    """
    u = x @ beta
    m = np.maximum.reduceat(u, starts)
    sizes = np.diff(np.append(starts, len(u)))
    mr = np.repeat(m, sizes)
    e = np.exp(u - mr)
    s0 = np.add.reduceat(e, starts)
    has = np.add.reduceat(chosen.astype(np.int64), starts) > 0
    uc = np.add.reduceat(np.where(chosen, u - mr, 0.0), starts)
    xc = np.add.reduceat(x * chosen[:, None], starts, axis=0)
    s1 = np.add.reduceat(x * e[:, None], starts, axis=0)
    p = s1 / s0[:, None]
    w = e / np.repeat(s0, sizes)
    info = (x * w[:, None]).T @ x - p.T @ p
    grad = (xc - p)[has].sum(axis=0)
    ll = float((uc - np.log(s0))[has].sum())
    return {"n": int(len(starts)), "ll": ll, "ll0": float(-np.log(sizes.astype(float)).sum()), "grad": grad, "info": info}


def binary_stats(x: np.ndarray, chosen: np.ndarray, starts: np.ndarray, beta: np.ndarray) -> dict:
    """Statistics of a logit of chosen against other rows, without constant."""
    p = 1.0 / (1.0 + np.exp(-(x @ beta)))
    ll = float(np.log(np.maximum(np.where(chosen, p, 1 - p), 1e-300)).sum())
    return {"n": len(x), "ll": ll, "ll0": 0.0, "grad": x.T @ (chosen - p), "info": (x * (p * (1 - p))[:, None]).T @ x}


def pack_choosers(design: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row per chooser with the numbers of its alternatives in a row: chosen (0 or 1), then the terms."""
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("chosen", *terms)])
    return cut_lineage(design.groupBy("segment", "chooser").agg(F.flatten(F.collect_list(numbers)).alias("alternatives")))


def summed_stats(choosers: DataFrame, k: int, betas: Mapping, stats, l2: float = 0.0) -> dict:
    """Per segment: log-likelihood, gradient and information at ``betas``, with a penalty of ``l2``.

    ``stats`` gives them for some choosers. They add up over choosers, so each task sums its
    own share of every segment, and Spark adds up the shares.
    """
    upper = np.triu_indices(k)

    def share(frames):
        for frame in frames:
            found = []
            for segment, rows in frame.groupby("segment"):
                tables = [np.asarray(a).reshape(-1, k + 1) for a in rows["alternatives"]]
                starts = np.cumsum([0, *[len(t) for t in tables[:-1]]])
                table = np.concatenate(tables)
                st = stats(table[:, 1:], table[:, 0] > 0, starts, betas[segment])
                found.append((segment, [float(st["n"]), st["ll"], st["ll0"], *st["grad"], *st["info"][upper]]))
            yield pd.DataFrame(found, columns=["segment", "sums"])

    parts = choosers.select("segment", "alternatives").mapInPandas(share, "segment long, sums array<double>")
    totals = parts.groupBy("segment").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(3 + k + len(upper[0]))]).alias("sums"))
    out = {}
    for r in totals.collect():
        n, ll, ll0, *rest = r["sums"]
        beta, info = np.asarray(betas[r["segment"]]), np.zeros((k, k))
        info[upper] = rest[k:]
        info = info + np.triu(info, 1).T + l2 * np.eye(k)
        out[r["segment"]] = {"n": int(n), "ll": ll - 0.5 * l2 * float(beta @ beta), "ll0": ll0, "grad": np.array(rest[:k]) - l2 * beta, "info": info}
    return out


def newton_grouped(
    stats_fn, segments: Sequence, k: int, masks: Mapping, max_iter: int = 25, tol: float = 1e-7, start: Mapping | None = None
) -> tuple[dict, dict]:
    """Newton steps for all segments at once; inactive (masked) terms stay at 0.

    ``stats_fn(betas)`` returns per-segment statistics from one Spark aggregation; the
    small per-segment solves happen on the driver. Segments whose step falls below
    ``tol``, or whose log-likelihood no longer changes (as under separation), stop
    moving; the loop ends when all have. ``start`` warm-starts a refit.
    """
    betas = {s: (np.array(start[s], dtype=float) if start and s in start else np.zeros(k)) for s in segments}
    for s in segments:
        betas[s][[i for i in range(k) if not masks[s][i]]] = 0.0
    st = stats_fn(betas)
    done = set()
    last_ll: dict = {}
    for _ in range(max_iter):
        for s in segments:
            if s in done or s not in st:
                continue
            ll = st[s]["ll"]
            stalled = s in last_ll and abs(ll - last_ll[s]) <= 1e-9 * (1.0 + abs(ll))
            if stalled or ll > -1e-3:
                # No further progress, or the segment is fitted perfectly (separation).
                done.add(s)
                continue
            last_ll[s] = ll
            act = [i for i in range(k) if masks[s][i]]
            if not act:
                done.add(s)
                continue
            g, h = st[s]["grad"][act], st[s]["info"][np.ix_(act, act)]
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(h, g, rcond=None)[0]
            step = np.clip(step, -5.0, 5.0)
            b = betas[s].copy()
            b[act] += step
            betas[s] = b
            if float(np.max(np.abs(step))) < tol:
                done.add(s)
        if len(done) >= len([s for s in segments if s in st]):
            break
        st = stats_fn(betas)
    return betas, st


def coefficient_rows(segments, terms, masks, betas, st) -> list[tuple]:
    """(segment, term, coef, std_err, p_value, rho2_adj, choosers) for active terms."""
    rows = []
    for s in segments:
        if s not in st:
            continue
        act = [i for i in range(len(terms)) if masks[s][i]]
        if not act:
            continue
        cov = np.linalg.pinv(st[s]["info"][np.ix_(act, act)])
        se = np.sqrt(np.maximum(np.diag(cov), 0.0))
        ll, ll0 = st[s]["ll"], st[s]["ll0"]
        rho2 = 1.0 - (ll - len(act)) / ll0 if ll0 else float("nan")
        for pos, i in enumerate(act):
            b = float(betas[s][i])
            z = b / se[pos] if se[pos] > 0 else float("nan")
            p = math.erfc(abs(z) / math.sqrt(2.0)) if not math.isnan(z) else float("nan")
            rows.append((s, terms[i], b, float(se[pos]), p, rho2, st[s]["n"]))
    return rows

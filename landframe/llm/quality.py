"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects documents whose figure lies above a cutoff. Cutoffs come from labelled
documents: they are admissible only if the exact binomial upper bound on the share of good
documents that any of the rules rejects stays below the allowed risk, in each stratum on its
own. Only the confidence is divided, among the strata (Bonferroni): the cutoffs of all rules are
tightened in one sequence and testing stops at the first failure, so neither rules nor steps
need a correction.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe.llm.texts import SPACES, stored, text_function

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WINDOW = 8
MAX_RISK = 0.02
CONFIDENCE = 0.95
#: Steps in which cutoffs are tried, per unit of a rule's figure.
STEPS = 50
LAST = 2 * STEPS

FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_exclaims long"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside ``window``-word runs that stand twice or more in the text.

    Runs get exact numbers by doubling: equal pairs, then equal fours, then equal eights.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    runs = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    width = 1
    while width < window:
        runs = np.unique(runs[:-width] * (len(words) + 1) + runs[width:], return_inverse=True)[1]
        width *= 2
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    edges[again + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def figures(text: str) -> tuple:
    """The counts named in FIGURES, over the whole text; words are split at ASCII white space."""
    raw = text.encode()
    words = raw.split()
    count = lambda kind: len(raw) - len(raw.translate(None, kind))
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return (
        len(words), len(text) - count(SPACES), count(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), count(CAPITALS), count(b"!"),
    )


def _rules(x: str = "") -> dict[str, Column]:
    """A share for each rule; high is bad."""
    c = lambda name: F.col(x + name)
    return {
        "symbols": c("n_symbols") / c("n_words"),
        "repeats": c("n_repeat_words") / c("n_words"),
        "same_lines": c("n_dup_lines") / c("n_lines"),
        "capitals": c("n_capitals") / c("word_chars"),
        "exclaims": c("n_exclaims") / c("n_words"),
    }


def base_failed(x: str = "") -> Column:
    """Under 20 words, or over 30 in 100 words inside repeated runs."""
    return (F.col(x + "n_words") < 20) | (100 * F.col(x + "n_repeat_words") > 30 * F.col(x + "n_words"))


def _step(share: Column) -> Column:
    """A cutoff step below which the share doesn't lie; null shares count as 0."""
    return F.least(F.ceil(F.coalesce(share, F.lit(0.0)) * STEPS), F.lit(LAST)).cast("int")


def binomial_tail(rejected: int, n: int, risk: float) -> float:
    """Chance of at most ``rejected`` among ``n`` if each is rejected with probability ``risk``."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(risk) + (n - k) * math.log1p(-risk)
        for k in range(rejected + 1)
    ]
    return min(1.0, math.fsum(map(math.exp, logs)))


def choose_cutoffs(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> list[int]:
    """A cutoff step for each rule (LAST: rejects nothing) that together reject good documents within the risk.

    Each row of ``steps`` has the rules' steps of ``good`` and ``bad`` labelled documents. From the
    loosest step on, rules are tightened wherever that rejects more bad documents, and good ones
    inside all that was tried count against the risk. What to try next depends only on bad
    documents and on good ones already counted, which leaves the bound exact. A cutoff that was
    tried is taken if it pays: rejecting a good document weighs ten times as much as missing a bad one.
    """
    n, best = int(good.sum()), [LAST] * steps.shape[1]
    tried, left = np.zeros(len(steps), bool), np.ones(len(steps), bool)
    for step in range(LAST - 1, -1, -1):
        for rule, own in enumerate(steps.T):
            above = left & (own > step)
            if not bad[above].any() or bad[left & (own > 0)].sum() <= 10 * good[above & tried].sum():
                continue
            tried |= own > step
            lost = int(good[tried].sum())
            if n == 0 or lost > risk * n or binomial_tail(lost, n, risk) > error:
                return best
            if bad[above].sum() > 10 * good[above].sum():
                best[rule], left = step, left & ~above
    return best


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = MAX_RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """``stratum`` and one cutoff step for each rule, from all labelled documents.

    ``measured`` has ``doc_id``, ``stratum`` and the figures. A document labelled more than
    once is good only if every label says so. Documents that fail the base rules don't count.
    A stratum with too few good documents gets cutoffs that reject nothing.
    """
    verdicts = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = list(_rules())
    held = measured.where(~base_failed()).join(verdicts, "doc_id")
    counts = held.select("stratum", "quality", *[_step(v).alias(k) for k, v in _rules().items()]).groupBy("stratum", *rules).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")
    )
    counts = stored(counts, "rule-counts")
    error = (1 - confidence) / max(1, counts.select("stratum").distinct().count())

    def cutoffs(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = choose_cutoffs(rows[rules].to_numpy(), rows.good.to_numpy(), rows.bad.to_numpy(), risk, error)
        return pd.DataFrame([[rows.stratum.iloc[0], *chosen]], columns=["stratum", *rules])

    schema = "stratum string, " + ", ".join(f"{r} int" for r in rules)
    return stored(counts.groupBy("stratum").applyInPandas(cutoffs, schema), "rule-cutoffs")


def kept(cutoffs: str, x: str = "") -> Column:
    """False for documents that fail the base rules or lie above a cutoff of their stratum."""
    above = [F.coalesce(_step(v) > F.col(f"{cutoffs}.{k}"), F.lit(False)) for k, v in _rules(x).items()]
    out = base_failed(x)
    for one in above:
        out = out | one
    return ~out


def _stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit("")).alias("stratum")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` and the figures of every document's whole text."""
    found = text_function(figures, FIGURES)(F.col("text"))
    return docs.select("doc_id", _stratum(), found.alias("found")).select("doc_id", "stratum", "found.*")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures and verdict of every document; strata are languages (null: a stratum of its own).

    Null and empty texts have no words and fail the base rules. Repeated rows are judged alike.
    """
    figured = stored(measured(docs), "rule-figures")
    cutoffs = fit_cutoffs(figured, labels)
    return (
        figured.alias("d").join(cutoffs.alias("c"), "stratum", "left")
        .select("d.*", base_failed().alias("base_failed"), kept("c").alias("kept"))
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    cutoffs = fit_cutoffs(measured(docs), labels)
    found = text_function(figures, FIGURES)(F.col("text"))
    rows = docs.select(F.struct("*").alias("doc"), _stratum(), found.alias("found"))
    return rows.alias("d").join(cutoffs.alias("c"), "stratum", "left").where(kept("c", "found.")).select("doc.*")

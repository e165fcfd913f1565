"""Skew-safe running totals against a plain sort, with a dominant group, ties, nulls and NaN."""

import math
import random

import pytest

from landframe.operators.windows import running_total_by_order


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # Group 1 holds well over a third of the rows; group None is a group of its own.
        g = 1 if i % 5 < 3 else (None if i % 5 == 3 else 2 + i % 7)
        o = rnd.choice([None, float("nan"), 0.0, 0.5]) if i % 11 == 0 else round(rnd.random() * 50, 1)
        v = None if i % 13 == 0 else rnd.randint(0, 9)
        rows.append((g, o, i, v))
    return rows


def _brute(rows, ascending, exclusive):
    def sort_key(r):
        o = r[1]
        if o is None:
            rank = (0 if ascending else 2, 0.0)
        elif math.isnan(o):
            rank = (1, math.inf) if ascending else (0, 0.0)
        else:
            rank = (1, o) if ascending else (1, -o)
        return (rank, r[2])

    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for rs in groups.values():
        run = 0.0
        for r in sorted(rs, key=sort_key):
            v = r[3] or 0
            run += v
            out[r[2]] = run - v if exclusive else run
    return out


@pytest.mark.parametrize("ascending,exclusive", [(True, False), (False, True), (False, False)])
def test_running_total_by_order_matches_sort(spark, ascending, exclusive):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, o double, k long, v int")
    got = running_total_by_order(df, "g", "o", "k", "v", "run", ascending=ascending, exclusive=exclusive, buckets=16)
    got = {r.k: r.run for r in got.collect()}
    assert got == pytest.approx(_brute(rows, ascending, exclusive))

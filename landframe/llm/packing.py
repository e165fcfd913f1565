"""Packing tokenized documents into as few sequences of fixed length as possible.

Sequences are filled one after the other by minimum bin slack: the longest piece left goes in,
and a subset-sum search over the lengths still available finds the pieces that fill the rest
best. The search needs only how many pieces there are of each length, a table no longer than a
sequence. A combination is used as often as its pieces last, so the number of searches is
bounded by the number of lengths, not by the data. Spark then gives every piece its place by
its number among the pieces of its length.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landframe.llm.secrets import SPLIT
from landframe.llm.texts import stored

CAPACITY = 1024
#: Tokens that a sequence may leave free for the sake of fewer pieces; few documents pack better with some.
SLACKS = (0, 1, 2, 4, 6, 8, 12)
#: The token after each document, and the vocabulary's only special token.
END, SPECIAL = 2, {"<|endoftext|>": 50256}


@lru_cache(1)
def _vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """Encodings of a whole text, and of one part that must not be cut any further."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    told = {"mergeable_ranks": {base64.b64decode(a): int(b) for a, b in pairs}, "special_tokens": SPECIAL}
    return tiktoken.Encoding("texts", pat_str=SPLIT, **told), tiktoken.Encoding("parts", pat_str=r"(?s:.+)", **told)


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """The text's ids; the name of a special token stands for it."""
    texts, parts = _vocabulary(ranks)
    try:
        return texts.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the library can't cut texts with millions of blanks in a row
        special = "|".join(map(regex.escape, SPECIAL))
        cut = (p for t in regex.split(f"({special})", text) for p in ([t] if t in SPECIAL else regex.findall(SPLIT, t)))
        return np.concatenate([parts.encode_to_numpy(p, allowed_special="all") for p in cut])


def pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed, unsigned 32-bit, little-endian) of all documents.

    A document's ids end with ``end``; null and empty texts have only that. Only documents longer
    than ``capacity`` are cut, and then only their first piece may be shorter. ``task`` and ``nth``
    number the pieces of each length within the task that made them.
    """
    with open(ranks, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.doc_id, batch.text):
                ids = np.append(token_ids(text or "", sent.value), end).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes(), task, seen[stop - start]))
                    seen[stop - start] += 1
            yield pd.DataFrame(rows, columns=names, dtype=object)

    fields = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary, task int, nth long"
    names = [f.split()[0] for f in fields.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, fields)


def fullest(left: dict[int, int], capacity: int = CAPACITY, slack: int = 0) -> dict[int, int]:
    """How many pieces of each length fill a sequence best, the longest one included.

    Bit ``t`` of a set says whether some pieces add up to ``t``. Of equally full choices the one
    with the longer pieces is taken, as short ones fit in later; up to ``slack`` tokens may stay
    free for the sake of fewer pieces.
    """
    longest = max(left)
    sums, before, room = 1, [], capacity - longest
    for length in sorted(x for x in left if x <= room):
        most = min(left[length] - (length == longest), room // length)
        before.append((length, most, sums))
        step = 1
        while most:
            taken = min(step, most)
            sums |= sums << taken * length
            most, step = most - taken, 2 * step
        sums &= (2 << room) - 1
    best, found = sums.bit_length() - 1, []
    for total in range(best, max(-1, best - slack - 1), -1):
        if sums >> total & 1:
            uses = Counter({longest: 1})
            for length, most, reached in reversed(before):
                n = next(n for n in range(min(most, total // length), -1, -1) if reached >> total - n * length & 1)
                uses[length] += n
                total -= n * length
            found.append(+uses)
    return min(found, key=Counter.total)


def combinations(counts: dict[int, int], capacity: int = CAPACITY, slack: int = 0) -> Iterator[tuple[int, dict[int, int]]]:
    """Fillings that use up all pieces, each with the number of sequences filled so."""
    left = dict(counts)
    while left:
        uses = fullest(left, capacity, slack)
        times = min(left[length] // n for length, n in uses.items())
        yield times, uses
        left = {x: n for x, n in ((x, n - times * uses.get(x, 0)) for x, n in left.items()) if n}


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """The fillings with the fewest sequences among some values of ``slack``.

    With many pieces the first already reaches the least possible number, and the search ends.
    """
    least, best = -(-sum(length * n for length, n in counts.items()) // capacity), None
    for slack in SLACKS:
        found = list(combinations(counts, capacity, slack))
        number = sum(times for times, _ in found)
        if best is None or number < best[0]:
            best = number, found
        if number == least:
            break
    return best[1]


def placed(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``pieces``, written once, each with its ``sequence_id`` and ``offset`` there."""
    spark = cut.sparkSession
    sizes = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows, used, sequence = [], Counter(), 0
    for times, uses in plan(counts, capacity):
        offset = 0
        for length, n in sorted(uses.items(), reverse=True):
            rows.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    fields = "length long, low long, high long, uses long, first long, at long"
    number = F.col("nth") + F.col("earlier")
    within = number - F.col("low")
    return (
        cut.join(numbered, ["length", "task"])
        .join(F.broadcast(spark.createDataFrame(rows, fields)), "length")
        .where((number >= F.col("low")) & (number < F.col("high")))
        .withColumn("sequence_id", F.col("first") + F.floor(within / F.col("uses")))
        .withColumn("offset", F.col("at") + within % F.col("uses") * F.col("length"))
        .select(*(c for c in cut.columns if c not in ("task", "nth")), "sequence_id", "offset")
    )


def pack(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence of at most ``capacity`` tokens.

    See ``pieces`` for what becomes of null, empty and long texts. Documents that repeat, also
    with their id, are packed as often as they occur; an empty table gives an empty result.
    Other columns than ``doc_id`` and ``text`` are not read.
    """
    return placed(stored(pieces(docs, ranks, capacity, end), "token-pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, its number of ``pieces`` and the joined ``ids`` of each sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part.ids))
    return packed.groupBy("sequence_id").agg(F.count("*").alias("pieces"), joined.alias("ids"))

"""Benchmark items inside documents, found by fingerprints of item-sized windows.

A window as long as an item slides over the document. Its SimHash sums the hashes of its
word shingles bit by bit, so similar windows differ in few bits. Items are indexed by blocks
of their fingerprint, one more than the bits that may differ: whatever lies within that radius
agrees in a block. What the index returns is verified by the exact weighted similarity of the
shingles. A document a little shorter than an item is compared with it as a whole. Windows without any shingle of an item can't be similar, so they are passed over.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm.texts import plain_words, text_function

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which fingerprints of similar windows may differ. At a similarity of 0.8 the mean is about 10.
RADIUS = 15
#: Items, and characters of them, searched in one pass over the documents; more take more passes.
BLOCK, BLOCK_CHARS = 20_000, 8_000_000

HITS = "item array<int>, similarity array<double>, first_word array<int>, n_words array<int>"


def shingles(words: list[bytes]) -> list[bytes]:
    """All runs of five words; of a shorter text the whole."""
    return [b" ".join(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))]


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    both = sum((a & b).values())
    return both / (a.total() + b.total() - both)


def bits(found: list[bytes]) -> np.ndarray:
    """A row of 64 signs for each shingle."""
    hashed = np.array([xxhash.xxh3_64_intdigest(s) for s in found], dtype="<u8")
    return np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """The signs of summed rows as 64-bit numbers."""
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8").ravel()


def blocks(prints: np.ndarray, radius: int = RADIUS) -> list[np.ndarray]:
    """``radius + 1`` pieces of each fingerprint, as even as 64 bits allow."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    return [(prints >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1) for a, b in zip(edges, edges[1:])]


class Index:
    """Benchmark items by number of words and fingerprint blocks."""

    def __init__(self, texts: list[str]):
        self.items: dict[int, Counter] = {}
        self.vocabulary: dict[bytes, int] = {}
        self.prints = np.zeros(len(texts), "<u8")
        sizes = np.zeros(len(texts), np.uint64)
        self.known: dict[int, set[bytes]] = defaultdict(set)
        for i, text in enumerate(texts):
            if words := plain_words(text):
                found = shingles(words)
                self.items[i] = Counter(found)
                self.known[min(SHINGLE, len(words))].update(found)
                self.prints[i] = fingerprints(bits(found).sum(0, keepdims=True))[0]
                sizes[i] = len(words)
        for found in self.known.values():
            for s in found:
                for word in s.split():
                    self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        self.runs = {size: np.unique(np.array([self._run(s.split()) for s in found])) for size, found in self.known.items()}
        self.lengths = sorted({int(n) for n in sizes if n})
        filled = np.flatnonzero(sizes)
        keys = [sizes[filled] << np.uint64(32) | values for values in blocks(self.prints[filled])]
        #: For each block the items in order of length and block value, and those keys.
        self.tables = [(key[order], filled[order]) for key in keys for order in [np.argsort(key, kind="stable")]]

    def _run(self, words: list[bytes]) -> int:
        """A number for a run of known words; different runs may share one."""
        total = 0
        for word in words:
            total = (total * 1_000_003 + self.vocabulary[word]) & 0x7FFFFFFFFFFFFFFF
        return total

    def _shared(self, words: list[bytes]) -> dict[int, np.ndarray]:
        """Where runs of words stand that an item may have too, by length of the run."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words], np.int64)
        found = {}
        for size, runs in self.runs.items():
            if len(ids) >= size:
                total, all_known = np.zeros(len(ids) - size + 1, np.int64), np.ones(len(ids) - size + 1, bool)
                for k in range(size):
                    part = ids[k : len(ids) - size + 1 + k]
                    total = (total * 1_000_003 + part) & 0x7FFFFFFFFFFFFFFF
                    all_known &= part > 0
                at = np.flatnonzero(all_known)
                at = at[runs[np.minimum(np.searchsorted(runs, total[at]), len(runs) - 1)] == total[at]]
                if len(at):
                    found[size] = at
        return found

    def search(self, text: str, least: float = SIMILARITY) -> list[tuple[int, float, int, int]]:
        """Item, similarity, first word and number of words of each item's best window in a text."""
        words = plain_words(text)
        best: dict[int, tuple[float, int, int]] = {}
        for size, at in self._shared(words).items():
            longest = max(n for n in self.lengths if min(SHINGLE, n) == size)
            for part in np.split(at, np.flatnonzero(np.diff(at) > 2 * longest) + 1):
                first, last = max(0, int(part[0]) - longest), min(len(words), int(part[-1]) + size + longest)
                found = [b" ".join(words[i : i + size]) for i in range(first, last - size + 1)]
                sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits(found), axis=0, dtype=np.int32)])
                hits = np.zeros(len(found) + 1, np.int32)
                hits[part - first + 1] = 1
                hits = np.cumsum(hits)
                # Only a text shorter than the item has fewer shingles here; below this share it can't be similar.
                windows = [
                    (n, wide, np.flatnonzero(hits[wide:] > hits[:-wide]))
                    for n in self.lengths if min(SHINGLE, n) == size and least * (n - size + 1) <= len(found)
                    for wide in [min(n - size + 1, len(found))]
                ]
                if windows:
                    lengths = np.concatenate([np.full(len(starts), n, np.uint64) for n, _, starts in windows])
                    starts = np.concatenate([starts for _, _, starts in windows])
                    prints = fingerprints(np.concatenate([sums[at + wide] - sums[at] for _, wide, at in windows]))
                    for row, i in self._near(lengths, prints):
                        start, wide = int(starts[row]), min(int(lengths[row]) - size + 1, len(found))
                        alike = similarity(self.items[i], Counter(found[start : start + wide]))
                        if alike >= least and alike > best.get(i, (0.0,))[0]:
                            best[i] = (alike, first + start, wide + size - 1)
        return [(i, *best[i]) for i in sorted(best)]

    def _near(self, lengths: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
        """Windows and items of one length whose fingerprints lie within the radius: all such pairs agree in a block."""
        pairs = []
        for (keys, items), values in zip(self.tables, blocks(prints)):
            wanted = lengths << np.uint64(32) | values
            first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            count = last - first
            rows = np.repeat(np.arange(len(prints)), count)
            found = items[np.arange(len(rows)) + np.repeat(first - np.cumsum(count) + count, count)]
            near = np.bitwise_count(prints[rows] ^ self.prints[found]) <= RADIUS
            pairs.append(np.stack([rows[near], found[near]], 1))
        return np.unique(np.concatenate(pairs), axis=0).tolist()


def _indexes(benchmark: DataFrame) -> Iterator[tuple[list, object]]:
    """Item ids and the index of each block of items, sent to every executor."""
    rows = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator()
    send, block, size = benchmark.sparkSession.sparkContext.broadcast, [], 0
    for row in rows:
        if block and (len(block) == BLOCK or size + len(row.text) > BLOCK_CHARS):
            yield [r.item_id for r in block], send(Index([r.text for r in block]))
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    if block:
        yield [r.item_id for r in block], send(Index([r.text for r in block]))


def _hits(sent):
    return text_function(lambda text: tuple(zip(*found)) if (found := sent.value.search(text)) else ([], [], [], []), HITS)(F.col("text"))


def find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and item of which it holds a similar passage.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the best
    window. Null and empty texts and items match nothing; repeated rows give repeated results.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, similarity double, first_word int, n_words int")
    for ids, sent in _indexes(benchmark):
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_type}")
        hits = docs.select("doc_id", _hits(sent).alias("h")).where(F.size("h.item") > 0)
        hits = hits.select("doc_id", F.explode(F.arrays_zip("h.item", "h.similarity", "h.first_word", "h.n_words")).alias("h")).select("doc_id", "h.*")
        out = out.unionByName(hits.join(names, "item").drop("item"))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage similar to a benchmark item, with all their columns."""
    for _, sent in _indexes(benchmark):
        docs = docs.where(F.size(_hits(sent).getField("item")) == 0)
    return docs

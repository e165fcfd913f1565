"""Near duplicates: an exact join of documents by the Jaccard similarity of their word shingles.

The Jaccard distance is a metric, so pivots can organise the join. Three steps lead to it:

1. Documents with equal shingle sets form a class, and classes are compared from then on.
   Every shingle goes to the task of its range, which tells whether another class has it. A
   class with under four fifths of its shingles shared has no partner; most texts end here.
2. What is left falls into regions: classes that share one of their rarest shingles, as many
   as a partner may lack and one more, stand in the same region, over chains too. Linked classes
   always do. Document pivots couldn't part these, as unrelated texts all lie at distance 1.
3. Inside a region documents are pivots. Each member belongs to its nearest pivot's Voronoi
   cell and is copied to further cells as far as the triangle inequality allows a partner
   there; cells are joined in the same way. Large regions are dealt to several tasks.

A shingle that very many documents have weighs on no task: equal shingles are found to be
shared where they are read and only one of them travels to the range's task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm.graph import components
from landframe.llm.texts import stored
from landframe.operators.joins import lookup

SHINGLE = 5
#: Links need 100 * common >= ALIKE * all shingles of both.
ALIKE = 80
#: Texts are read in parts of about this many bytes, so that a task's memory has a bound.
PART_BYTES = 2_000_000
#: Shingles of a region that one task joins at most; larger regions are dealt to several tasks.
REGION_SHINGLES = 4_000_000
PIVOTS = 8

WORDS_KEPT = 200_000
#: Shingle hashes have 56 bits, so that seven bytes of each travel.
HASHED = np.uint64(0xFFFFFFFFFFFFFF00)
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _shingle_sets(texts: list[str], words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one text after another, and the number of each text's."""
    def number(word: bytes) -> int:
        if len(words) >= WORDS_KEPT:
            words.clear()
        words[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    get, numbers = words.get, []
    for text in texts:
        found = text.encode().lower().split()
        numbers.append(np.fromiter((get(w) or number(w) for w in found), np.uint64, len(found)))
    sizes = np.array([len(x) for x in numbers], np.int64)
    hashed, owner = np.concatenate(numbers), np.repeat(np.arange(len(texts)), sizes)
    runs, run_owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(hashed) >= SHINGLE:
        last = len(hashed) - SHINGLE + 1
        runs = sum(hashed[i : last + i] * MIX[i] for i in range(SHINGLE))
        whole = owner[:last] == owner[SHINGLE - 1 :]
        runs, run_owner = runs[whole], owner[:last][whole]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    starts = np.cumsum(sizes) - sizes
    own = [(hashed[starts[i] : starts[i] + sizes[i]] * MIX[: sizes[i]]).sum() ^ MIX[sizes[i]] for i in short]
    runs = np.concatenate([runs, np.array(own, np.uint64)])
    run_owner = np.concatenate([run_owner, short])
    runs ^= runs >> np.uint64(31)
    runs = runs * MIX[0] & HASHED
    order = np.lexsort((runs, run_owner))
    runs, run_owner = runs[order], run_owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (run_owner[1:] != run_owner[:-1])
    return runs[new], np.bincount(run_owner[new], minlength=len(texts))


#: Rows between tasks: classes, a number for each (of shingles here or in all), packed shingles and document ids.
PACKED = "kind string, group long, classes binary, counts binary, shingles binary, docs array<long>"
COLUMNS = ["kind", "group", "classes", "counts", "shingles", "docs"]


def _pack(kind: str, group: np.ndarray, classes: np.ndarray, shingles: np.ndarray) -> list[tuple]:
    """A row for each group with its shingles, class by class."""
    order = np.lexsort((classes, group))
    group, classes, shingles = group[order], classes[order], shingles[order].view(np.uint8).reshape(-1, 8)[:, 1:]
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    out = []
    for a, b in zip(edges, edges[1:]):
        own, counts = np.unique(classes[a:b], return_counts=True)
        out.append((kind, int(group[a]), own.tobytes(), counts.astype(np.uint32).tobytes(), shingles[a:b].tobytes(), None))
    return out


def _column(rows: pd.DataFrame, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Class and hash of every packed shingle."""
    packed = _column(rows, "shingles", np.uint8).reshape(-1, 7)
    shingles = np.zeros((len(packed), 8), np.uint8)
    shingles[:, 1:] = packed
    return np.repeat(_column(rows, "classes", np.uint64), _column(rows, "counts", np.uint32)), shingles.view(np.uint64).ravel()


def _read(bits: int):
    """Texts to packed rows: shingles by range, those already known to be shared by class, and the documents."""
    groups, shift = 1 << bits, np.uint64(64 - bits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[bytes, int] = {}
        for batch in batches:
            texts = [t or "" for t in batch.text]
            parts = np.cumsum([len(t) for t in texts]) // PART_BYTES
            for part in np.unique(parts):
                own = np.flatnonzero(parts == part)
                runs, sizes = _shingle_sets([texts[i] for i in own], words)
                ends = np.cumsum(sizes)
                classes = np.array([xxhash.xxh3_64_intdigest(runs[e - n : e].tobytes()) for e, n in zip(ends, sizes)], np.uint64)
                ids = [None if pd.isna(x) else int(x) for x in batch.doc_id.iloc[own]]
                spread = 2 * groups + int(classes[0] % np.uint64(groups))
                out = [("documents", spread, classes.tobytes(), sizes.astype(np.uint32).tobytes(), None, ids)]
                once = np.unique(classes, return_index=True)[1]
                at = (classes[once] >> shift).astype(np.int64)
                for group in np.unique(at):
                    its = once[at == group]
                    out.append(("sizes", groups + int(group), classes[its].tobytes(), sizes[its].astype(np.uint32).tobytes(), None, None))
                wanted = np.repeat(np.isin(np.arange(len(own)), once), sizes)
                keys, runs = np.repeat(classes, sizes)[wanted], runs[wanted]
                order = np.argsort(runs, kind="stable")
                keys, runs = keys[order], runs[order]
                first = np.ones(len(runs), bool)
                first[1:] = runs[1:] != runs[:-1]
                shared = ~first | ~np.append(first[1:], True)
                out += _pack("range", (runs[first] >> shift).astype(np.int64), keys[first], runs[first])
                out += _pack("shared", groups + (keys[shared] >> shift).astype(np.int64), keys[shared], runs[shared])
                yield pd.DataFrame(out, columns=COLUMNS)

    return run


def _shared(bits: int):
    """Of a range's shingles, those of two classes or more; other rows pass unchanged."""
    groups, shift = 1 << bits, np.uint64(64 - bits)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        if rows.kind.iloc[0] != "range":
            return rows
        classes, shingles = _unpack(rows)
        order = np.lexsort((classes, shingles))
        classes, shingles = classes[order], shingles[order]
        same = shingles[1:] == shingles[:-1]
        other = same & (classes[1:] != classes[:-1])
        starts = np.flatnonzero(np.append(True, ~same))
        again = np.repeat(np.add.reduceat(np.append(False, other).astype(np.int64), starts) > 0, np.diff(np.append(starts, len(shingles))))
        classes, shingles = classes[again], shingles[again]
        return pd.DataFrame(_pack("shared", groups + (classes >> shift).astype(np.int64), classes, shingles), columns=COLUMNS)

    return run


def _partnered(rows: pd.DataFrame) -> pd.DataFrame:
    """Classes that share enough of their shingles to have a partner, with those shingles."""
    told = rows[rows.kind == "sizes"]
    known, at = np.unique(_column(told, "classes", np.uint64), return_index=True)
    totals = _column(told, "counts", np.uint32)[at].astype(np.int64)
    classes, shingles = _unpack(rows[rows.kind == "shared"])
    order = np.lexsort((shingles, classes))
    classes, shingles = classes[order], shingles[order]
    new = np.ones(len(classes), bool)
    new[1:] = (classes[1:] != classes[:-1]) | (shingles[1:] != shingles[:-1])
    classes, shingles = classes[new], shingles[new].view(np.int64)
    own, starts, counts = np.unique(classes, return_index=True, return_counts=True)
    totals = totals[np.searchsorted(known, own)]
    kept = np.flatnonzero(100 * counts >= ALIKE * totals)
    return pd.DataFrame({
        "class": own[kept].view(np.int64), "n": totals[kept],
        "shingles": pd.Series([shingles[starts[i] : starts[i] + counts[i]] for i in kept], dtype=object),
    })


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Id, class and number of shingles of each document."""
    for batch in batches:
        for row in batch.itertuples():
            sizes = np.frombuffer(row.counts, np.uint32).astype(np.int64)
            yield pd.DataFrame({"doc_id": pd.array(list(row.docs), "Int64"), "class": np.frombuffer(row.classes, np.int64), "n_shingles": sizes})


def regions(classes: DataFrame) -> DataFrame:
    """``class`` and ``region``: classes with a partner, those that may be linked in one region.

    Of its shingles a class may lack ``n - ceil(0.8 n)`` in a partner. So among one more, taken
    from the rarest on, the partner has at least one, and takes it from its own rarest too.
    """
    each = classes.select("class", "n", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    rare = each.join(counts, "shingle").groupBy("class", "n").agg(F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("held"))
    lacking = F.col("n") - F.size("held")
    room = F.floor(F.col("n") * (100 - ALIKE) / 100) + 1 - lacking
    picked = rare.where(room > 0).select("class", F.explode(F.slice("held", F.lit(1), room.cast("int"))).alias("x")).select("class", "x.shingle")
    picked = stored(picked, "near-rarest")
    hubs = picked.groupBy("shingle").agg(F.min("class").alias("hub"), F.count("*").alias("found")).where("found > 1")
    met = picked.join(hubs, "shingle").where("class != hub").select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()
    return components(met).select(F.col("node").alias("class"), F.col("root").alias("region"))


class _Region:
    """Sets of one region, compared with pivots; keeps a forest of the links found."""

    def __init__(self, classes: np.ndarray, sizes: np.ndarray, shingles: list[np.ndarray]):
        self.classes, self.sizes = classes, sizes
        counts = np.array([len(s) for s in shingles])
        self.starts = np.cumsum(counts) - counts
        self.flat = np.unique(np.concatenate(shingles), return_inverse=True)[1]
        self.ends = self.starts + counts
        self.group = np.arange(len(classes))
        self.links: list[tuple[int, int]] = []

    def _part(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.ends[members] - self.starts[members]
        starts = np.cumsum(lengths) - lengths
        return self.flat[np.arange(lengths.sum()) + np.repeat(self.starts[members] - starts, lengths)], starts

    def join(self, members: np.ndarray) -> None:
        """Find links until what is left is known to hang together; pairs inside a group need no comparison."""
        while len(members) > 1:
            groups, at, counts = np.unique(self.group[members], return_inverse=True, return_counts=True)
            if len(groups) == 1:
                return
            outside = np.flatnonzero(at != counts.argmax())
            pivots = members[outside[:: max(1, len(outside) // PIVOTS)][:PIVOTS]]
            flat, starts = self._part(members)
            distances = []
            for pivot in pivots:
                mark = np.zeros(int(self.flat.max()) + 1, np.int32)
                mark[self.flat[self.starts[pivot] : self.ends[pivot]]] = 1
                common = np.add.reduceat(mark[flat], starts)
                union = self.sizes[members] + self.sizes[pivot] - common
                distances.append(1 - common / union)
                for other in members[100 * common >= ALIKE * union]:
                    if self.group[other] != self.group[pivot]:
                        self.links.append((int(self.classes[pivot]), int(self.classes[other])))
                        self.group[self.group == self.group[other]] = self.group[pivot]
            rest = ~np.isin(members, pivots)
            members, distance = members[rest], np.array(distances)[:, rest]
            if len(members) < 2:
                return
            cells = distance <= distance.min(0) + 2 * (1 - ALIKE / 100) + 1e-9
            if cells.sum(1).max() <= 0.7 * len(members):
                for cell in cells:
                    self.join(members[cell])
                return


def _join_region(rows: pd.DataFrame) -> pd.DataFrame:
    region = _Region(rows["class"].to_numpy(), rows.n.to_numpy(), list(rows.shingles))
    region.join(np.arange(len(rows)))
    return pd.DataFrame(region.links, columns=["a", "b"], dtype="int64")


def links(classes: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of linked classes that connect all that are linked, directly or over others.

    A region beyond ``REGION_SHINGLES`` is cut into blocks, and each two of them form a task.
    """
    sizes = classes.select("class", "n").join(places, "class").groupBy("region").agg(
        F.ceil(2 * F.sum("n") / REGION_SHINGLES).cast("int").alias("blocks")
    ).withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    placed = classes.join(places.join(sizes, "region"), "class").withColumn("own", F.pmod(F.xxhash64("class"), "blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1), lambda i: F.struct(F.least(i, "own").alias("i"), F.greatest(i, "own").alias("j")))
    dealt = placed.withColumn("pair", F.explode(pairs)).select("region", "pair.i", "pair.j", "class", "n", "shingles")
    return dealt.groupBy("region", "i", "j").applyInPandas(_join_region, "a long, b long")


def near_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included. A text
    under five words is one shingle; without words, or null, it is linked with nothing. Equal
    texts are linked; so are repeated rows. A null id counts only if its component has no other.
    """
    session = docs.sparkSession
    bits = min(16, max(1, int(session.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_read(bits), PACKED)
    packed = stored(packed.groupBy("group").applyInPandas(_shared(bits), PACKED), "near-shared")
    members = packed.where("kind = 'documents'").mapInPandas(_documents, "doc_id long, class long, n_shingles long")
    partnered = packed.where("kind IN ('shared', 'sizes')").groupBy("group").applyInPandas(_partnered, "class long, n long, shingles array<long>")
    partnered = stored(partnered, "near-classes")
    joined = components(links(partnered, regions(partnered)))
    members = lookup(members, joined.withColumnRenamed("node", "class"), "class")
    members = stored(members.select("doc_id", "n_shingles", F.coalesce("root", "class").alias("root")), "near-members")
    least = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return lookup(members, least, "root").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id.

    All columns stay. Rows that repeat an id and its text become one; an id that stands on
    several texts is judged for each. Documents without words or without an id stay.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_groups(docs.where("doc_id IS NOT NULL").select(key.alias("doc_id"), "text")).where("component_id IS NOT NULL")
    named = docs.where("doc_id IS NOT NULL").select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    met = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(named, "key")
    first = met.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("kept")).select("kept.key")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").isNull().alias("nameless"), key.alias("key"))
    own = rows.where("NOT nameless").dropDuplicates(["key"]).join(first, "key", "left_semi")
    return own.select("doc.*").unionByName(rows.where("nameless").select("doc.*"))

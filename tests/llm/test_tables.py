"""Jobs over tables that the tests build: odd rows, empty tables, clashing columns, skew and brute force."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landframe.llm import graph, jobs, near, quality, secrets, sharding, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, class int, shard int"


def rows_of(texts, start=0):
    return [(start + i, t, "en", "s", len(t or ""), "x", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder of tables with odd rows and one of empty tables; some columns are named like the library's own."""
    draw = random.Random(3)
    prose = [" ".join(f"w{draw.randrange(500)}" for _ in range(60)) for _ in range(30)]
    odd = [None, "", " \n\t", "one", prose[0], prose[0], prose[1] + " more", prose[1], "long " * 30000, "x" * 100000, *prose]
    docs = rows_of(odd) + [rows_of(odd)[4]] * 3 + [(None, prose[2], None, None, None, None, None, None)] * 2
    tables = {
        "documents": (docs, DOCS),
        "labels": ([(i, i % 5 and 1, 0) for i in range(40)] + [(3, None, None), (None, 1, 0), (4, 1, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, prose[5]), (1, prose[5]), (2, None), (None, "")], "item_id long, text string"),
        "pages": ([(1, "http://a.example/", "<article><p>Some words here</article><footer>no</footer>"), (1, None, None), (None, "u", ""), (2, "u", "<p>" * 3000)], "page_id long, url string, html string"),
    }
    full, empty = (str(tmp_path_factory.mktemp(x)) for x in ("odd", "empty"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


PER_DOCUMENT = [jobs.slot_shards, jobs.quality_verdicts, jobs.token_digests, jobs.personal_data, jobs.near_duplicates, jobs.found_secrets, jobs.license_notices]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_each_document_has_a_row(spark, folders, job):
    full, empty = folders
    want = sorted(str(r.doc_id) for r in jobs.table(spark, full, "documents").collect())
    assert sorted(str(r.doc_id) for r in job(spark, full).collect()) == want
    assert job(spark, empty).count() == 0


def test_pages_and_leaks_of_odd_tables(spark, folders):
    full, empty = folders
    texts = {(r.page_id, r.url): (r.text, r.n_chars) for r in jobs.page_texts(spark, full).collect()}
    assert texts == {(1, "http://a.example/"): ("Some words here", 15), (1, None): ("", 0), (None, "u"): ("", 0), (2, "u"): ("", 0)}
    assert {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, full).collect()} == {(15, 1)}
    assert jobs.page_texts(spark, empty).count() == jobs.benchmark_leaks(spark, empty).count() == 0


def test_shards_are_even_and_maps_move_few_slots(spark, tmp_path):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.expr("repeat('ab ', cast(id % 97 AS int))").alias("text"))
    records = sharding.document_records(docs)
    sizes, path = sharding.slot_sizes(records), str(tmp_path / "map")
    sharding.save_map(sharding.rebalance(sizes, 16), path)
    first = sharding.load_map(spark, path)
    sharding.save_map(sharding.rebalance(sizes, 17, first), path)
    second = sharding.load_map(spark, path)
    for slot_map, shards in ((sharding.load_map(spark, path, 1), 16), (second, 17)):
        placed = sharding.place(records, slot_map).toPandas()
        by = placed.groupby("shard")["size"].sum()
        assert len(by) == shards and by.max() - by.min() < 0.01 * by.mean()
        assert all(sorted(g.position) == list(range(len(g))) for _, g in placed.groupby("shard"))
    old, new = (m.toPandas().set_index("virtual_slot") for m in (sharding.load_map(spark, path, 1), second))
    moved = old.shard != new.shard.reindex(old.index)
    assert old.bytes[moved].sum() < 1.6 * old.bytes.sum() / 17


def brute_components(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return [min(k for k, r in enumerate(root) if r == root[i]) for i in range(len(sets))]


@pytest.mark.parametrize("region", [near.REGION_SHINGLES, 2000])
def test_near_groups_equal_brute_force(spark, monkeypatch, region):
    """Chains of small edits, large groups round the threshold and a passage in every text."""
    monkeypatch.setattr(near, "REGION_SHINGLES", region)
    draw = random.Random(6)
    common, texts = " ".join(f"c{i}" for i in range(12)), [None, "", "A b", "a B", "a b c"]
    for group in range(8):
        words = [f"g{group}w{draw.randrange(900)}" for _ in range(60)]
        for _ in range(draw.choice([1, 2, 5, 40])):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(60)] = f"e{draw.randrange(50)}"
            texts.append(" ".join(copy) + " " + common)
            words = copy if draw.random() < 0.3 else words
    docs = spark.createDataFrame(rows_of(texts), DOCS).repartition(3)
    got = {r.doc_id: r.component_id for r in near.near_groups(docs).collect()}
    want = brute_components(texts)
    assert [got[i] for i in range(len(texts))] == want
    kept = near.one_of_each(docs.union(docs.limit(4)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.text and r.text.strip()) == sorted({w for w, t in zip(want, texts) if t and t.strip()})


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}


def test_kept_documents_have_all_columns(spark, folders):
    docs, labels = (jobs.table(spark, folders[0], name) for name in ("documents", "labels"))
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    masked = secrets.masked(docs, jobs.byte_ranks())
    assert masked.columns == docs.columns and masked.where("text IS NULL").count() == 1


def test_archive_records_can_be_read_back(spark):
    schema = "record_id string, target_uri string, date string, http_header string, payload string"
    rows = [("<urn:a>", "http://a.example/é", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\nServer: x", "<p>Größe &amp; <b>mehr</b></p><script>no</script>"), ("<urn:b>", None, None, None, None)]
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    found = warc.derivatives(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and len({r.record_id for r in found}) == 4
    payloads = {r[0]: (r[4] or "").encode() for r in rows}
    for r in found:
        head, block = r.record.encode().split(b"\r\n\r\n", 1)
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        block = block[: int(fields["Content-Length"])]
        assert r.record.encode() == head + b"\r\n\r\n" + block + b"\r\n\r\n"
        assert fields["WARC-Refers-To"] == r.refers_to and fields["WARC-Block-Digest"] == digest(block)
        assert r.source_digest == digest(payloads[r.refers_to])
    blocks = {(r.refers_to, r.record_type): r.record for r in found}
    assert "Größe & mehr\r\n" in blocks["<urn:a>", "conversion"]
    assert "source-header: Server: x\r\n" in blocks["<urn:a>", "metadata"] and "source-header" not in blocks["<urn:b>", "metadata"]


def test_an_id_on_two_texts_is_judged_for_each(spark):
    words = [f"w{i}" for i in range(60)]
    docs = [(5, " ".join(words)), (7, " ".join(words[:-1])), (7, "another text of seven clean words here"), (7, "another text of seven clean words here"), (None, " ".join(words)), (8, None)]
    kept = near.one_of_each(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([docs[0], docs[2], docs[4], docs[5]], key=str)


def test_a_slot_map_places_later_records(spark):
    def records(first, last):
        return sharding.document_records(spark.range(first, last).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text")))

    slot_map = sharding.rebalance(sharding.slot_sizes(records(0, 300)), 4)
    placed = sharding.place(records(300, 1300), slot_map)
    assert slot_map.count() == sharding.SLOTS and placed.count() == 1000


def test_pipeline_on_odd_and_empty_tables(spark, folders):
    """Every step keeps the documents' columns but the last, and only texts that the rules pass come out."""
    full, empty = folders
    docs = jobs.table(spark, full, "documents")
    for name, step in corpus_pipeline.STAGES:
        before, docs = docs, step(spark, docs, full)
        assert docs.columns == (["doc_id", "n_tokens", "ids"] if name == "tokens" else before.columns), name
    found = corpus_pipeline.run(spark, full).collect()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert len(ids) == len(set(ids)) > 10 and 15 not in ids and all(r.n_tokens * 4 == len(r.ids) for r in found)
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_a_header_that_ends_with_its_blank_line_leaves_none(spark):
    row = ("urn:1", "http://a.example/", None, "HTTP/1.1 200 OK\r\nServer: a\r\n\r\n", "<p>x</p>")
    made = warc.derivatives(spark.createDataFrame([row], "record_id string, target_uri string, date string, http_header string, payload string"))
    block = made.where("record_type = 'metadata'").first().record.split("\r\n\r\n", 1)[1]
    assert block.endswith("source-header: HTTP/1.1 200 OK\r\nsource-header: Server: a\r\n\r\n\r\n") and "\r\n\r\nsource" not in block

"""Packed sequences: every token once, in its place, in about as few sequences as possible."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from landframe.llm import jobs, packing

PIECES = "doc_id long, text string, ids string, length int, task int"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_give_back_every_document(spark, tokenizer):
    draw = random.Random(1)
    texts = [None, "", " ", "a", "<|endoftext|> b", "é\n\n  x", " ".join(str(draw.random()) for _ in range(3000))]
    texts += [" ".join(draw.choice(["land", "Zone", "42", "ähm"]) for _ in range(draw.randrange(900))) for _ in range(150)] + ["copy of a text"] * 60
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], PIECES).repartition(4)
    packed = packing.pack(docs, jobs.byte_ranks())
    rows = [(r.doc_id, r.piece, r.start, r.length, r.sequence_id, r.offset, r.ids) for r in packed.collect()]
    for i, text in enumerate(texts):
        own = sorted(r for r in rows if r[0] == i)
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(r[6] for r in own) == struct.pack(f"<{len(want)}I", *want)
        assert [r[2] for r in own] == [sum(r[3] for r in own[:k]) for k in range(len(own))]
        assert all(r[3] == 1024 for r in own[1:])
    found = {}
    for r in rows:
        found.setdefault(r[4], []).append((r[5], r[3], r[6]))
    for parts in found.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 1024
    assert len(found) <= -(-sum(r[3] for r in rows) // 1024) + 1
    joined = {r.sequence_id: (r.pieces, bytes(r.ids)) for r in packing.sequences(packed).collect()}
    assert joined == {k: (len(p), b"".join(x[2] for x in p)) for k, p in found.items()}


def test_no_documents_no_sequences(spark):
    assert packing.pack(spark.createDataFrame([], PIECES), jobs.byte_ranks()).count() == 0


def test_millions_of_blanks(tokenizer):
    with open(jobs.byte_ranks(), "rb") as file:
        ranks = file.read()
    for text in (" " * 1_500_000 + "a <|endoftext|>b", "a\n" + "\n" * 1_200_000):
        assert packing.token_ids(text, ranks).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_fillings_use_each_piece_once_and_few_sequences():
    draw = random.Random(2)
    for _ in range(30):
        counts = {draw.randrange(1, 101): draw.randrange(1, 40) for _ in range(draw.randrange(1, 60))}
        used = {}
        for times, uses in packing.plan(counts, 100):
            assert sum(length * n for length, n in uses.items()) <= 100
            for length, n in uses.items():
                used[length] = used.get(length, 0) + times * n
        assert used == counts


def test_fullest_filling_matches_trying_all():
    draw = random.Random(4)
    for _ in range(200):
        pieces = [draw.randrange(1, 60) for _ in range(draw.randrange(1, 10))]
        longest, *others = sorted(pieces, reverse=True)
        sums = {sum(x for i, x in enumerate(others) if k >> i & 1) for k in range(1 << len(others))}
        uses = packing.fullest({x: pieces.count(x) for x in pieces}, 60)
        assert sum(x * n for x, n in uses.items()) == longest + max(s for s in sums if longest + s <= 60)
        assert all(n <= pieces.count(x) for x, n in uses.items())

"""Secrets in documents: known forms, and random strings that a tokenizer can't compress.

Words and names of a language fall into few tokens of a byte-pair vocabulary, random
characters into many. So a long unbroken string with few characters per token is taken for a
secret, unless it has the form of a digest, a UUID, a number or a name put together of words.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm.texts import Places, per_document, text_function

KINDS = ("assign", "access", "hex", "random")
#: Strings with fewer characters per token than this count as random.
RATIO = 2.0
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
#: Numbers, and words joined by dashes, underlines or slashes, each with a few digits at its end at most.
NAME = re.compile(r"[0-9+/_=-]+|[/_=+-]*(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}(?:[/_=+-]+(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+))*[/_=+-]*")
#: How the rank file's vocabulary cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of assigned secrets, access keys and long hexadecimal strings."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def random_strings(text: str, ranks: bytes, ratio: float = RATIO) -> list[tuple[int, int, str]]:
    """Long strings of the whole text that take many tokens for their length."""
    found = []
    for m in LONG.finditer(text):
        string = m[0]
        if NAME.fullmatch(string) or DIGEST.fullmatch(string) or UUID.fullmatch(string):
            continue
        if len(string) < ratio * len(_vocabulary(ranks).encode_ordinary(string)):
            found.append((m.start(), m.end(), "random"))
    return found


def secrets(text: str, ranks: bytes, ratio: float = RATIO) -> list[tuple[int, int, str]]:
    """All secrets of a text in order; random strings only where no known form stands."""
    spans = known_forms(text)
    known = Places(s[:2] for s in spans)
    free = [s for s in random_strings(text, ranks, ratio) if not known.touch(s[0], s[1])]
    return sorted(spans + free, key=lambda s: (s[0], KINDS.index(s[2]))) if free else spans


def _written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _summary(text: str, ranks: bytes, ratio: float) -> tuple:
    spans = secrets(text, ranks, ratio)
    base = [s for s in spans if s[2] != "random"]
    counts = [sum(s[2] == kind for s in spans) for kind in KINDS]
    return *counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)


def mask(text: str, ranks: bytes, ratio: float = RATIO) -> str:
    """The text with each secret replaced by ``[SECRET]``; secrets that overlap become one."""
    out, end = [], 0
    for a, b, _ in secrets(text, ranks, ratio):
        if b > end:
            if a >= end:
                out += [text[end:a], "[SECRET]"]
            end = b
    return "".join(out) + text[end:] if out else text


def _ranks(docs: DataFrame, path: str):
    """The rank file, sent to every executor; under a MB whatever the data."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def scan(docs: DataFrame, ranks: str, ratio: float = RATIO) -> DataFrame:
    """Counts by kind, a digest of the known forms and all spans of every document.

    ``spans`` lists ``kind:start:end`` in code points; null and empty texts have none.
    """
    sent = _ranks(docs, ranks)
    fields = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    return per_document(docs, lambda text: _summary(text, sent.value, ratio), fields)


def masked(docs: DataFrame, ranks: str, ratio: float = RATIO) -> DataFrame:
    """The documents with their secrets masked; ``n_chars`` follows the new text."""
    sent = _ranks(docs, ranks)
    clean = text_function(lambda text: (mask(text, sent.value, ratio),), "text string")(F.col("text"))
    out = docs.withColumn("text", F.when(F.col("text").isNotNull(), clean.getField("text")))
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out

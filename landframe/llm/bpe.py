"""Exact byte-pair encoding by dynamic programming over prefixes.

Merging pairs in rank order gives every prefix of a word one encoding, and so one last
token. That token ends at the prefix's end, and it is the only one that is compatible with the
last token of what stands before it: no merge across their border comes first. So a single
pass over a word that keeps the last token of each prefix finds the ids, by following those
tokens back from the end.

The tokens that end at each place come from an automaton over the vocabulary. The vocabulary
is a ``tokenizers`` file of kind BPE with word ends, lower-casing and byte-level symbols.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm.texts import held, per_document

WORD_END = "</w>"
#: Bytes of words, and number of token pairs, that a worker remembers at most; it only saves time.
WORD_BYTES, PAIRS = 56 << 20, 120_000
#: Bytes that Python takes for a remembered word beside its characters and ids.
ENTRY = 250


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as Latin-1 stand for themselves, the others follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts with one vocabulary; ``definition`` is the file's content."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        self.vocab: dict[str, int] = told["model"]["vocab"]
        specials = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.names = {i: t for t, i in [*self.vocab.items(), *specials.items()]}
        self.specials = specials
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        split = next(x["pattern"]["Regex"] for x in told["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pieces = regex.compile(split).findall
        self.symbols = dict(enumerate(byte_symbols()))
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, (left, right) in enumerate(tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in told["model"]["merges"]):
            self.rank.setdefault((left, right), rank)
            self.parts.setdefault(left + right, (left, right))
        self.matches = ahocorasick.Automaton()
        for token in self.vocab:
            if self._sound(token):
                text = token.removesuffix(WORD_END) + "\0" * token.endswith(WORD_END)
                self.matches.add_word(text, (len(text) - text.endswith("\0"), token))
        self.matches.make_automaton()
        self.compatible = lru_cache(PAIRS)(self._compatible)
        self.known: dict[str, tuple[bytes, str]] = {}
        self.earlier: dict[str, tuple[bytes, str]] = {}
        self.known_bytes = 0

    def _border(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stood at the token's left (0) or right (1) end, each with the rank of the merge that took it in."""
        found, taken = [(token, float("inf"))], self.parts.get(token)
        while taken:
            found.append((taken[side], self.rank[taken]))
            taken = self.parts.get(taken[side])
        return found

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging keeps the border: any merge across it comes too late.

        Among merges of one rank the leftmost comes first.
        """
        ends = self._border(left, 1)
        for y, y_taken in self._border(right, 0):
            for x, x_taken in ends:
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_taken and rank <= y_taken:
                    return False
        return True

    def _sound(self, token: str) -> bool:
        """Whether the token can come out of merging at all: its own parts hold together until they merge."""
        parts = self.parts.get(token)
        if not parts:
            return len(token.removesuffix(WORD_END)) == 1
        own, ends = self.rank[parts], self._border(parts[0], 1)
        for y, y_taken in self._border(parts[1], 0):
            for x, x_taken in ends:
                rank = self.rank.get((x, y))
                if rank is not None and rank < own and rank < x_taken and rank <= y_taken:
                    return False
        return all(len(p.removesuffix(WORD_END)) == 1 or self._sound(p) for p in parts)

    def word(self, piece: str) -> list[int]:
        """Ids of one word as the vocabulary's split pattern cuts it out."""
        text = "".join(self.symbols[b] for b in piece.encode())
        size, compatible = len(text), self.compatible
        last: list[str] = [""] * (size + 1)
        for end, (length, token) in self.matches.iter(text + "\0"):
            stop = end + 1
            if stop >= size:
                if stop == size:
                    continue  # the last symbol always carries the word's end
                stop = size
            if not last[stop] and (stop == length or (before := last[stop - length]) and compatible(before, token)):
                last[stop] = token
        ids, at = [], len(text)
        while at:
            token = last[at]
            ids.append(self.vocab[token])
            at -= len(token.removesuffix(WORD_END))
        return ids[::-1]

    def _learn(self, piece: str) -> tuple[bytes, str]:
        """A word's packed ids and tokens; words not met since the memory last filled up are forgotten."""
        found = self.earlier.pop(piece, None)
        if not found:
            ids = self.word(piece)
            found = struct.pack(f"<{len(ids)}I", *ids), " ".join(self.names[i] for i in ids)
        size = len(piece) + len(found[0]) + len(found[1]) + ENTRY
        if self.known_bytes + size > WORD_BYTES // 2:
            self.earlier, self.known, self.known_bytes = self.known, {}, 0
        if size < WORD_BYTES // 2:
            self.known[piece] = found
            self.known_bytes += size
        return found

    def _parts(self, text: str) -> list[tuple[bytes, str]]:
        """Packed ids and decoded tokens of each word and special token of a text."""
        out = []
        for part in self.split_specials.split(text) if self.split_specials else [text]:
            if part in self.specials:
                out.append((struct.pack("<I", self.specials[part]), part))
            elif part:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                known, learn = self.known.get, self._learn
                out += [known(p) or learn(p) for p in self.pieces(plain)]
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(ids for ids, _ in self._parts(text))

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by single blanks, as the vocabulary has no decoder of its own."""
        return " ".join(self.names[i] for i, in struct.iter_unpack("<I", ids))

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the packed ids and SHA-256 of the decoded text."""
        packed, tokens = zip(*parts) if (parts := self._parts(text)) else ((), ())
        ids, decoded = b"".join(packed), " ".join(tokens)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def _encoder(definition: str) -> Encoder:
    return held("encoder", lambda: Encoder(definition))


def _definition(docs: DataFrame, path: str):
    """The vocabulary file, read once where the job starts and sent to every executor; a few MB whatever the data."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every document (null text: empty)."""
    sent = _definition(docs, vocabulary)
    return per_document(docs, lambda text: _encoder(sent.value).digest(text), "n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers, of every document."""
    sent = _definition(docs, vocabulary)
    return per_document(docs, lambda text: (_encoder(sent.value).encode(text),), "ids binary").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )

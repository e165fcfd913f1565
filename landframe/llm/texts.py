"""Helpers shared by the document operations."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landframe.functions.keyed import checkpoint_dir

#: White space that parts words, as UTF-8 bytes.
SPACES = b" \t\n\v\f\r"

#: Lower-cases ASCII letters and blanks all ASCII characters that are neither letters nor digits.
PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """Words of ASCII letters, ASCII digits and all characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(PLAIN).split()


_held: dict[object, object] = {}
_owner: list[str] = []


def held(key: object, build: Callable[[], object]) -> object:
    """``build()``, kept by the Python worker for its next tasks.

    A worker holds one such object. It is freed when the worker starts on another document
    function, as Spark reuses workers for later stages.
    """
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


class Places:
    """Stretches of a text, with quick answers on what lies over them."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self.starts = [a for a, _ in ordered]
        self.reach = list(accumulate((b for _, b in ordered), max))

    def touch(self, start: int, end: int) -> bool:
        """Whether any of them shares a character with ``[start, end)``."""
        i = bisect_left(self.starts, end)
        return i > 0 and self.reach[i - 1] > start

    def hold(self, start: int, end: int) -> bool:
        """Whether any of them holds all of ``[start, end)``."""
        i = bisect_right(self.starts, start)
        return i > 0 and self.reach[i - 1] >= end


def text_function(function: Callable[[str], tuple], returns: str) -> Callable[..., Column]:
    """Column function that gives each text (null: the empty text) to ``function``.

    ``returns`` lists the fields of the resulting struct. Spark hands the texts over in
    Arrow batches; ``function`` sees one whole text at a time. It is declared nondeterministic
    so that Spark runs it once for a row, not again for every filter on its fields.
    """
    names, own = T.StructType.fromDDL(returns).fieldNames(), uuid.uuid4().hex

    @F.pandas_udf(returns)
    def run(texts: pd.Series) -> pd.DataFrame:
        if _owner[:] != [own]:
            _held.clear()
            _owner[:] = [own]
        return pd.DataFrame([function(t or "") for t in texts], columns=names, dtype=object)

    return run.asNondeterministic()


def per_document(docs: DataFrame, function: Callable[[str], tuple], returns: str) -> DataFrame:
    """``doc_id`` and the fields that ``function`` returns for each document's text."""
    found = text_function(function, returns)(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared checkpoint folder, and read back.

    Later steps then start from files that every executor can read, whichever is lost.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Derived records of a web archive: metadata and plain text for each captured response.

Both derived records point to their response by ``WARC-Refers-To``. The metadata record
carries the response's HTTP header lines and digests, the conversion record the page's text.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe.llm.texts import text_function

UNSEEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)")
BREAK = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
CRLF = "\r\n"


def plain_text(page: str) -> str:
    """All readable text of a page, a line for each block."""
    seen = UNSEEN.sub(" ", page)
    tagged = seen.rfind(">") + 1  # no tag ends beyond it
    text = html.unescape(TAG.sub("", BREAK.sub("\n", seen[:tagged])) + seen[tagged:])
    return "\n".join(x for line in text.split("\n") if (x := " ".join(line.split())))


def labelled_digest(content: Column) -> Column:
    """``sha1:`` and the digest in base 32, as archives write it."""
    hexadecimal = F.sha1(content.cast("binary"))
    fifths = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*fifths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def record_name(*parts: Column) -> Column:
    """A record id in UUID form that follows from its parts, so that a repeated run names records alike."""
    return F.regexp_replace(F.md5(F.concat_ws("|", *parts)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``record_type`` ``metadata`` and ``conversion``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_header`` (status and header
    lines) and ``payload``. Returned are the record's fields and ``record``, its full text as it
    goes into an archive file. A null header, date or address is left out of the record; a null
    payload counts as empty, and its conversion record has an empty block. Repeated responses
    give repeated records.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    text = text_function(lambda page: (plain_text(page),), "text string")(payload).getField("text")
    source = responses.select(
        "record_id", "target_uri", "date", labelled_digest(payload).alias("source_digest"),
        F.octet_length(payload).cast("long").alias("source_length"),
        F.regexp_replace(F.regexp_replace(F.coalesce("http_header", F.lit("")), r"^\s+|\s+$", ""), r"\r?\n", CRLF).alias("header"), text.alias("text"),
    )
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))
    about = F.concat(
        line("source-payload-digest", F.col("source_digest")), line("source-payload-length", F.col("source_length")),
        F.when(F.col("header") == "", "").otherwise(F.regexp_replace(F.concat("header", F.lit(CRLF)), r"(?m)^(?=[^\r\n])", "source-header: ")),
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), about.alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("text").alias("block")),
    )
    made = source.select("record_id", "target_uri", "date", "source_digest", F.explode(kinds).alias("kind")).select(
        record_name(F.col("record_id"), F.col("kind.record_type")).alias("record_id"), "kind.record_type",
        F.col("record_id").alias("refers_to"), "target_uri", "date", "kind.content_type", "source_digest",
        labelled_digest(F.col("kind.block")).alias("block_digest"), F.octet_length("kind.block").cast("long").alias("content_length"), "kind.block",
    )
    record = F.concat(
        F.lit("WARC/1.1" + CRLF), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Target-URI", F.col("target_uri")), line("WARC-Date", F.col("date")),
        line("WARC-Block-Digest", F.col("block_digest")), line("Content-Type", F.col("content_type")),
        line("Content-Length", F.col("content_length")), F.lit(CRLF), F.col("block"), F.lit(CRLF * 2),
    )
    return made.withColumn("record", record).drop("block")

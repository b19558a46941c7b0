"""Removal of lines that many documents repeat (menus, licences, notices).

Every line is normalised and hashed; lines found in too many documents are dropped
everywhere but in one document, and the rest of each text is put together again by
line position.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import broadcast_if_small
from .common import free_name, map_texts, stored

MIN_CHARS = 40
MIN_DOCS = 5


def _long_lines(min_chars: int):
    def of(texts: list[str]) -> tuple[list]:
        rows = []
        for text in texts:
            found: dict[int, list[int]] = {}
            for position, line in enumerate(text.encode().split(b"\n")):
                if len(line) >= min_chars:
                    key = line.strip(b" \t\n\r\x0b\x0c").lower()
                    if len(key.decode()) >= min_chars:
                        found.setdefault(xxhash.xxh3_128_intdigest(key), []).append(position)
            rows.append([{"a": (k >> 64) - (1 << 63), "b": (k & (1 << 64) - 1) - (1 << 63), "positions": p}
                         for k, p in found.items()])
        return (rows,)

    return of


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id`` and the positions (from 0) of the lines that it loses.

    A line's key is the line without ASCII white space at its ends, with A-Z in lower
    case. Keys of at least ``min_chars`` characters that ``min_docs`` documents or more
    hold are kept only in the largest ``doc_id`` that has them. Repeated rows of one
    ``doc_id`` count as one document. Each row sends a key once, and only documents that
    lose a line come back.
    """
    kind = "lines array<struct<a: bigint, b: bigint, positions: array<int>>>"
    lines = map_texts(docs, _long_lines(min_chars), kind).select("doc_id", F.inline("lines"))
    lines = stored(lines, "line-keys")
    common = (lines.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("holder"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    # Stored, the common keys are counted and sent to all tasks, so a key in most documents stays
    # spread over them. Beyond that size both sides are plain shuffles, whose large keys get split.
    common = broadcast_if_small(stored(common, "common-lines"))
    return (lines.join(common, ["a", "b"]).where(F.col("doc_id") < F.col("holder"))
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    r"""``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines end at ``\n`` only. A null or empty text is one empty line and comes back
    empty; a row without ``doc_id`` keeps all its lines; columns named like the two
    new ones are replaced. An empty table gives an empty table.
    """
    doc, positions = free_name(docs, "holder"), free_name(docs, "dropped")
    lost = repeated_lines(docs, min_chars, min_docs).select(F.col("doc_id").alias(doc), F.col("dropped").alias(positions))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    dropped = F.coalesce(positions, F.array().cast("array<int>"))
    joined = docs.join(lost, F.col("doc_id") == F.col(doc), "left")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(positions, i)), "\n")
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.size(dropped).cast("long"),
        "text": F.when(F.col(doc).isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
    }).drop(doc, positions)


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that is left."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

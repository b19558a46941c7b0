"""Packing of tokenised documents into as few fixed-size training sequences as possible.

Pieces are packed best-fit within each partition. Nearly full sequences are done; the
underfull ones go on as single items to a smaller number of partitions, round by round,
until what is left fits one partition or no longer shrinks.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_texts, stored

MAX_TOKENS = 1024
END_TOKEN = 2
# What stands for one token wherever a text holds it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Items that one task packs at a time (about 100 MB).
ITEMS_PER_TASK = 250_000

_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
_WHITE_RUN = re.compile(r"\s\s")
# A run of white space too long for the split pattern; it is one piece, but for a last character before a word.
_LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{20000,}")
_MEMBERS = "array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint, offset: bigint>>"


@lru_cache(maxsize=1)
def _encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The byte-level BPE, once with the plain split and once with the one for runs of white space.

    Both split alike where no two white-space characters meet; the plain one needs no
    look-ahead and is half as fast again.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tuple(tiktoken.Encoding(name, pat_str=_SPLIT + white, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)
                 for name, white in (("plain", r"\s"), ("full", r"\s+(?!\S)|\s+")))


def encode(texts: list[str], ranks: bytes, end_token: int = END_TOKEN) -> Iterator[np.ndarray]:
    """Token ids of each text, closed by ``end_token``; a special token in a text is one token."""
    plain, full = _encodings(ranks)
    for text in texts:
        ids, start = [], 0
        for run in _LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += full.encode(text[start:run.start()], allowed_special="all")
            ids += full._encode_single_piece(text[run.start():end])
            start = end
        ids += (full if _WHITE_RUN.search(text, start) else plain).encode(text[start:], allowed_special="all")
        ids.append(end_token)
        yield np.array(ids, "<u4")


def read_ranks(tokenizer: str | None = None) -> bytes:
    """The merge ranks in ``tokenizer``, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_pieces(docs: DataFrame, ranks: bytes, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row a piece: only documents over ``max_tokens`` are cut, and only the first piece is shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(texts: list[str]) -> tuple[list]:
        rows = []
        for ids in encode(texts, shared.value):
            first = (len(ids) - 1) % max_tokens + 1
            starts = [0, *range(first, len(ids), max_tokens)]
            rows.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                         for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))])
        return (rows,)

    kind = "pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
    return map_texts(docs, cut, kind).select("doc_id", F.inline("pieces"))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: the longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = n = 0  # rooms: bit r is set where a bin with room r is open
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            into = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, into, n = capacity, n, n + 1
        bins[item] = into
        if room > length:
            open_bins[room - length].append(into)
            rooms |= 1 << room - length
    return bins


def _merge(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Best-fit packed items; each result row is a bin with the members of its items."""
    lengths = items["total"].to_numpy()
    into = best_fit(lengths, capacity)
    order = np.argsort(into, kind="stable")
    into, lengths = into[order], lengths[order]
    first = np.flatnonzero(np.r_[True, into[1:] != into[:-1]])
    before = np.cumsum(lengths) - lengths
    place = before - np.repeat(before[first], np.diff(np.r_[first, len(into)]))
    lists = items["members"].combine_chunks().take(pa.array(order))
    counts = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten()
    fields = {f.name: flat.field(f.name) for f in flat.type}
    fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(place, counts))
    ends = np.r_[0, np.cumsum(counts)]
    members = pa.ListArray.from_arrays(pa.array(ends[np.r_[first, len(into)]], pa.int32()),
                                       pa.StructArray.from_arrays(list(fields.values()), fields=list(flat.type)))
    return pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(lengths, first)), members], ["total", "members"])


def _packer(capacity: int, per_task: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= per_task:
                yield _merge(pa.Table.from_batches(held), capacity)
                held, rows = [], 0
        if rows:
            yield _merge(pa.Table.from_batches(held), capacity)

    return run


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and gapless ``offset`` of each.

    A round deals the items to as many tasks as they need, packs each task's items, and
    sets aside the sequences that are full to within 1/128. It ends once one task had
    all items, or a round closed fewer than a hundredth of them.
    """
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.col("length").alias("total"), F.array(member).cast(_MEMBERS).alias("members"))
    nearly = max_tokens - max_tokens // 128
    done = items.where(F.col("total") >= nearly)
    items = items.where(F.col("total") < nearly)
    left = items.count()
    while left:
        tasks = -(-left // items_per_task)
        packed = stored(items.repartition(tasks).mapInArrow(_packer(max_tokens, 2 * items_per_task), items.schema),
                        "packed")
        items = packed.where(F.col("total") < nearly)
        before, left = left, items.count()
        if tasks == 1 or left > 0.99 * before:
            done, left = done.unionByName(packed), 0
        else:
            done = done.unionByName(packed.where(F.col("total") >= nearly))
    numbered = done.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.inline("members"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Where every token of ``docs`` goes in sequences of at most ``max_tokens`` tokens.

    One row a piece: ``doc_id``, ``piece``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset``. A null or empty text is one piece holding the end token. Repeated rows
    are packed each on their own. An empty table gives an empty one.
    """
    pieces = stored(token_pieces(docs, read_ranks(tokenizer), max_tokens), "pieces")
    return pack_pieces(pieces, max_tokens).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_sequences(docs: DataFrame, packing: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids`` in order.

    ``doc_id`` must name one row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer))
    ids = map_texts(docs, lambda texts: (list(encode(texts, shared.value)),), "doc_ids array<bigint>")
    parts = packing.join(ids, "doc_id").select("sequence_id", F.struct(
        "offset", F.slice("doc_ids", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("ids")).alias("part"))
    ordered = F.array_sort(F.collect_list("part"))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))

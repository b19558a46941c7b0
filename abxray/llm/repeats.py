"""Exact removal of long repeated strings, within and across documents.

Every byte inside a string of ``LENGTH`` bytes that also starts elsewhere goes. All starts
of such strings are cut into short runs at places that only the text itself decides, so
equal strings are cut alike wherever they stand. Runs are matched by hashes of the bytes
that all their strings share. Where whole runs are equal, the case is clear; where only
part of a run can repeat, at the ends of a repeated passage, the few bytes around it are
sorted with a suffix array, and neighbours in it show which strings repeat.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stored, with_row_key
from .suffixes import suffix_array

LENGTH = 200
GRAM = 8                # bytes whose hash decides where a run of starts ends
RUN = 48                # starts in a run at most
EDGE = RUN - 1          # bytes on either side that only some strings of a run cover
FREE = EDGE // 2        # of those, bytes that differ within half a run
BYTES_PER_PART = 16 << 20
EDGES_PER_KEY = 4096    # beyond them, the edges of a key are split into their strings

_PRIME, _INVERSE = np.uint64(0x100000001B3), np.uint64(pow(0x100000001B3, -1, 1 << 64))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(28)
# A run of string starts: first start, the anchor's distance from it, and how many more starts.
_RUN = np.dtype([("core_low", "<u4"), ("core_high", "<u2"), ("all_low", "<u4"), ("all_high", "<u2"),
                 ("start", "<u4"), ("ahead", "u1"), ("more", "u1")])
_HOLDER = struct.Struct("<qq")  # a document and a start in it
_EDGE = "key long, more int, before int, edge binary, holders binary"
_SPAN = np.dtype([("start", "<u4"), ("ahead", "u1"), ("more", "u1"), ("sure", "u1"), ("open", "u1")])


class _Hashes:
    """Hashes of any stretches of a byte array from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.back = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _INVERSE)])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 2, _PRIME)])
        self.sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers)]

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.back[start]
        x = (x ^ x >> np.uint64(32)) * _MIX
        return (x ^ x >> np.uint64(29)) * _MIX


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of starts in the texts, and the text each is in."""
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, _RUN), np.zeros(0, np.int64)
    hashes = _Hashes(data)
    gram = hashes.of(slice(0, n + EDGE), slice(GRAM, n + EDGE + GRAM))
    least = gram >> _PLACE_BITS << _PLACE_BITS | np.arange(len(gram), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, RUN - 32):  # the least of RUN grams from each start on
        least = np.minimum(least[:-step], least[step:])
    anchor = (least & (np.uint64(1) << _PLACE_BITS) - np.uint64(1)).astype(np.int64)
    inside = np.zeros(n + 1, np.int32)
    long = sizes >= LENGTH
    np.add.at(inside, first[long], 1)
    np.add.at(inside, first[long] + sizes[long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    anchor = anchor[starts]
    new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(starts) else np.zeros(0, np.int64)
    low, high = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    anchor = anchor[new]
    owner = np.searchsorted(first, low, side="right") - 1
    runs = np.empty(len(low), _RUN)
    core = hashes.of(anchor, anchor + LENGTH - EDGE)
    whole = hashes.of(low, high + LENGTH) + (anchor - low).astype(np.uint64) * _MIX
    for name, value in (("core", core), ("all", whole)):
        runs[f"{name}_low"], runs[f"{name}_high"] = value.astype(np.uint32), value >> np.uint64(48)
    runs["start"], runs["ahead"], runs["more"] = low - first[owner], anchor - low, high - low
    return runs, owner


def _deal(n_parts: int):
    """Send every run to the part that its shared bytes name."""
    names = ["part", "docs", "counts", "runs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = rows.column("doc_id").cast(pa.int64()).to_numpy()
                runs, owner = _runs([(t or "").encode() for t in rows.column("text").to_pylist()])
                part = runs["core_low"] % n_parts
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(n_parts + 1))
                made = []
                for p in np.flatnonzero(np.diff(edges)):
                    chosen = order[edges[p]:edges[p + 1]]
                    held, counts = np.unique(owner[chosen], return_counts=True)
                    made.append((p, ids[held].tobytes(), counts.astype(np.uint32).tobytes(), runs[chosen].tobytes()))
                columns = zip(*made, strict=True) if made else [[]] * 4
                types = [pa.int32()] + [pa.binary()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def _match(table: pa.Table, n_homes: int) -> pa.Table:
    """Tell each document its runs whose shared bytes occur again, in one part.

    ``sure`` runs occur again whole. ``open`` ones stand for all runs equal to them, and
    are to be compared with the others that share their middle.
    """
    docs, counts, runs = (np.frombuffer(b"".join(table[c].to_pylist()), t)
                          for c, t in (("docs", np.int64), ("counts", np.uint32), ("runs", _RUN)))
    docs = np.repeat(docs, counts)
    core, whole = (runs[f"{c}_high"].astype(np.uint64) << np.uint64(32) | runs[f"{c}_low"] for c in ("core", "all"))
    order = np.argsort(core, kind="stable")
    again = core[order][1:] == core[order][:-1]
    order = order[(np.r_[False, again] | np.r_[again, False])[:len(order)]]
    order = order[np.lexsort((whole[order], core[order]))]
    core, whole, docs, runs = core[order], whole[order], docs[order], runs[order]
    new_core = np.r_[True, core[1:] != core[:-1]][:len(core)]
    new_whole = new_core | np.r_[True, whole[1:] != whole[:-1]][:len(core)]
    spans = np.zeros(len(core), _SPAN)
    if len(core):
        group = np.cumsum(new_core) - 1
        kind = np.cumsum(new_whole) - 1
        spans["sure"] = np.bincount(kind)[kind] > 1
        spans["open"] = new_whole & (np.bincount(group, new_whole)[group] > 1)
    for name in ("start", "ahead", "more"):
        spans[name] = runs[name]
    home = docs % n_homes
    order = np.lexsort((docs, home))
    rows = []
    for h in np.unique(home):
        chosen = order[np.searchsorted(home, h, sorter=order):np.searchsorted(home, h, side="right", sorter=order)]
        rows.append((h, docs[chosen].tobytes(), spans[chosen].tobytes()))
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.binary(), pa.binary()], strict=True)],
                    ["home", "docs", "spans"])


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document of a home: all its repeated runs, and how many of them are open."""
    docs, spans = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("docs", np.int64), ("spans", _SPAN)))
    order = np.argsort(docs, kind="stable")
    held, at = np.unique(docs[order], return_index=True)
    spans = spans[order]
    return pa.table({"doc_id": held, "spans": pa.array([x.tobytes() for x in np.split(spans, at[1:])][:len(held)], pa.binary()),
                     "n_open": np.bincount(np.searchsorted(held, docs[order]), spans["open"], len(held)).astype(np.int32)})


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each open run, in two halves, each keyed by all that its strings share.

    Strings from the first half of the longest possible run share more bytes before the
    anchor, the others more bytes after it. What a string has besides is ``FREE`` bytes
    long, in ``edge``, where those of the run's strings follow one another.
    """
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            data, spans = text.encode(), np.frombuffer(spans, _SPAN)
            for start, ahead, more, _, is_open in spans.tolist():
                anchor = start + ahead
                middle = anchor - FREE
                for side, first, last in ((b"first", anchor - EDGE, middle - 1), (b"second", middle, anchor)):
                    low, high = max(first, start), min(last, start + more)
                    if is_open and low <= high:
                        shared = data[last:first + LENGTH]
                        key = int.from_bytes(hashlib.blake2b(shared, digest_size=8, person=side).digest(), "little", signed=True)
                        rows.append((key, high - low, last - low, data[low:last] + data[first + LENGTH:high + LENGTH],
                                     _HOLDER.pack(doc_id, low)))
        yield _edge_batch(rows)


def _edge_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["key", "more", "before", "edge", "holders"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of the edges as an edge of its own, keyed by all its bytes; equal ones are one row."""
    for batch in batches:
        found: dict[tuple[int, int, bytes], list[bytes]] = {}
        for key, more, before, edge, holder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            doc_id, start = _HOLDER.unpack(holder)
            for nth in range(more + 1):
                found.setdefault((key, before - nth, edge[nth:nth + FREE]), []).append(_HOLDER.pack(doc_id, start + nth))
        yield _edge_batch([
            (int.from_bytes(hashlib.blake2b(_HOLDER.pack(key, left) + free, digest_size=8).digest(), "little", signed=True),
             0, left, free, b"".join(holders)) for (key, left, free), holders in found.items()])


def spread_edges(edges: DataFrame) -> DataFrame:
    """``edges`` with those of frequent keys split into strings, so that only equal strings must meet in a task."""
    frequent = F.broadcast(edges.groupBy("key").count().where(F.col("count") > EDGES_PER_KEY).select("key"))
    return edges.join(frequent, "key", "left_anti").unionByName(
        edges.join(frequent, "key", "left_semi").mapInArrow(_strings, _EDGE))


def _sorted_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The starts whose strings occur again, found as neighbours in a suffix array over the edges."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    _, group, members = np.unique(table["key"].to_numpy(), return_inverse=True, return_counts=True)
    n_holders = pc.binary_length(table["holders"]).to_numpy() // _HOLDER.size
    shared = (members[group] > 1) | (n_holders > 1)
    n_holders = n_holders[shared]
    table, group = table.filter(pa.array(shared)), group[shared]
    if not len(group):
        return
    edges = table["edge"].to_pylist()
    more, before = table["more"].to_numpy(), table["before"].to_numpy()
    sizes = np.array([len(e) for e in edges])
    text = b"".join(edges)
    ranks = np.empty(len(text), np.int64)
    ranks[suffix_array([b + 1 for b in text])] = np.arange(len(text))
    row = np.repeat(np.arange(len(edges)), more + 1)  # one entry a string
    nth = np.arange(len(row)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    at, left = (np.cumsum(sizes) - sizes)[row] + nth, before[row] - nth
    order = np.lexsort((ranks[at], left, group[row]))
    row, nth, at, left = row[order], nth[order], at[order], left[order]
    same = (group[row][1:] == group[row][:-1]) & (left[1:] == left[:-1])
    data = np.frombuffer(text, np.uint8)
    for k in range(FREE):
        same &= data[at[1:] + k] == data[at[:-1] + k]
    again = np.r_[False, same] | np.r_[same, False] | (n_holders[row] > 1)
    row, nth = row[again], nth[again]
    holders = np.frombuffer(b"".join(table["holders"].to_pylist()), "<i8").reshape(-1, 2)
    many = n_holders[row]
    held = np.repeat((np.cumsum(n_holders) - n_holders)[row] - np.cumsum(many) + many, many) + np.arange(many.sum())
    yield pa.RecordBatch.from_arrays([pa.array(holders[held, 0]), pa.array(holders[held, 1] + np.repeat(nth, many))],
                                     ["doc_id", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated strings out of each text."""
    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        rows = []
        for doc_id, text, spans, starts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans", "starts")),
                                               strict=True):
            data = (text or "").encode()
            spans = np.frombuffer(spans or b"", _SPAN)
            spans = spans[spans["sure"] > 0]
            first = np.r_[spans["start"].astype(np.int64), np.array(starts or [], np.int64)]
            end = np.r_[first[:len(spans)] + spans["more"], first[len(spans):]] + LENGTH
            step = np.bincount(first, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(step)[:len(data)] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(first) else data
            rows.append((doc_id, kept, len(data), len(data) - len(kept), int((np.diff(gone, prepend=False) & gone).sum())))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``kept`` bytes of its text, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings are judged on the input as a whole, overlapping ones count, and none reaches
    from one document into the next. A null or empty text keeps nothing and loses nothing.
    Rows that share a ``doc_id``, or have none, are compared and cut like all others.
    """
    docs, key = with_row_key(docs.select("doc_id", "text"))
    if key != "doc_id":
        cut = remove_repeats(docs.select(F.col(key).alias("doc_id"), "text")).withColumnRenamed("doc_id", key)
        return docs.select(key, "doc_id").join(cut, key).drop(key)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + size // BYTES_PER_PART
    dealt = docs.mapInArrow(_deal(n_parts), "part int, docs binary, counts binary, runs binary")
    matched = dealt.groupBy("part").applyInArrow(lambda t: _match(t, n_parts), "home int, docs binary, spans binary")
    spans = stored(matched.groupBy("home").applyInArrow(_gather, "doc_id long, spans binary, n_open int"), "runs")
    edges = docs.join(spans.where("n_open > 0"), "doc_id").select("doc_id", "text", "spans").mapInArrow(
        _edges, _EDGE)
    again = spread_edges(stored(edges, "edges")).repartition(2 * n_parts + 10, "key").mapInArrow(_sorted_edges, "doc_id long, start long")
    starts = stored(again, "starts").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    joined = docs.join(spans.select("doc_id", "spans").join(starts, "doc_id", "left"), "doc_id", "left")
    return joined.select("doc_id", "text", "spans", "starts").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_text_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and a digest of the bytes that are left."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles overlap by three quarters. In a
fixed order, rare shingles first, the first shingle that two linked documents share lies
in the short prefix of both. A rare one is indexed alone. Where it is frequent, both
documents hold many shared frequent shingles, and two of them stand close together in both
extended prefixes; so frequent ones are indexed as pairs of near neighbours. Candidates
from the index are verified on their whole sets.

Documents with equal sets are one class from the start. Classes are linked to one hub per
index entry first; only what is then still apart is compared further, so a group of
thousands of copies costs a few comparisons for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import slices, stored, with_row_key
from .components import connected_components

WORDS = 5
PERCENT = 75            # of the union that two linked sets share
RARE = 32               # sets that a shingle may be in to be indexed alone
MOST_COUNTED = 65_535   # sets a shingle is in, as far as they order shingles; ties go by hash
GAP = 3                 # positions between two frequent shingles indexed as a pair; see _index_keys
BYTES_PER_PART = 24 << 20
SLICE_BYTES = 3 << 20
CELLS = 128             # counts in the sketch of a set
FEW_SETS = 100_000      # sets to verify whose numbers are sent to every task; more are found by a shuffle
BLOCK = 1000            # sets on each side of a comparison in blocks

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MASK = np.uint64((1 << 48) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves every output bit."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: list[str], width: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of
    fewer than ``width`` words is one shingle; one without words has none.
    """
    words = [t.encode().lower().split() for t in texts]
    counts = np.array([len(w) for w in words])
    raw = np.frombuffer(b" ".join(b" ".join(w) for w in words if w) + b" ", np.uint8)
    if not counts.sum():
        return [np.zeros(0, np.uint64)] * len(texts)
    ends = np.flatnonzero(raw == 0x20) + 1
    starts = np.r_[0, ends[:-1]]
    powers = np.cumprod(np.full((ends - starts).max(), 0x100000001B3, np.uint64))
    word = _mixed(np.add.reduceat(raw * powers[np.arange(len(raw)) - np.repeat(starts, ends - starts)], starts))
    rolled = np.r_[word, np.zeros(width, np.uint64)]
    shingle = sum(rolled[k:len(word) + k] * _MIX ** np.uint64(k) for k in range(width))
    shingle = _mixed(shingle)
    out, at = [], 0
    for n in counts:
        if n >= width:
            out.append(np.unique(shingle[at:at + n - width + 1]))
        else:
            whole = (word[at:at + n] * np.cumprod(np.full(n, _MIX))).sum(dtype=np.uint64, keepdims=True)
            out.append(_mixed(whole[:n] + np.uint64(n)))
        at += n
    return out


_DEALT = ("part int, ids binary, classes binary, sizes binary, class_of binary, size_of binary, counts binary, "
          "low binary, high binary")


def _deal(n_parts: int):
    """Send each shingle, with the sets it is in, to the part its hash names; 48 bits of it are enough there."""
    names = [c.split()[0] for c in _DEALT.split(", ")]

    def rows(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
        sets = shingle_sets([t or "" for t in batch.column("text").to_pylist()])
        sizes = np.array([len(s) for s in sets], np.uint32)
        classes = _mixed(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64) + sizes)
        own, first = np.unique(classes, return_index=True)
        first = first[sizes[first] > 0]  # equal sets of this slice are sent once
        own = classes[first]
        hashes = np.concatenate([sets[i] for i in first]) & _MASK if len(first) else np.zeros(0, np.uint64)
        holder = np.repeat(np.arange(len(first)), sizes[first])
        part = (hashes % np.uint64(n_parts)).astype(np.uint32)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(n_parts + 1))
        made = []
        for p in range(n_parts):
            chosen = order[edges[p]:edges[p + 1]]
            members = number % n_parts == p
            if len(chosen) or members:
                held, counts = np.unique(holder[chosen], return_counts=True)
                ids = batch.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
                made.append([p, *(a.tobytes() if members else b"" for a in (ids, classes, sizes)),
                             own[held].tobytes(), sizes[first][held].tobytes(), counts.astype(np.uint32).tobytes(),
                             hashes[chosen].astype(np.uint32).tobytes(),
                             (hashes[chosen] >> np.uint64(32)).astype(np.uint16).tobytes()])
        types = [pa.int32()] + [pa.binary()] * (len(names) - 1)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                yield rows(piece, number)
                number += 1

    return run


_FOUND = "home int, ids binary, classes binary, sizes binary, holders binary, holder_sizes binary, shared binary"
_SHARED = np.dtype([("sets", "<u2"), ("high", "<u2"), ("low", "<u4")])


def _count(table: pa.Table, n_homes: int) -> pa.Table:
    """Count the sets each shingle of one part is in, and tell each set its shingles that others have too.

    Also passes on which document is in which class.
    """
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    owner, size, counts = column("class_of", np.uint64), column("size_of", np.uint32), column("counts", np.uint32)
    low, high = column("low", np.uint32), column("high", np.uint16)
    own, first = np.unique(owner, return_index=True)
    once = np.zeros(len(owner), bool)
    once[first] = True  # the same set from another slice says nothing new
    keep = np.repeat(once, counts)
    low, high, holder = low[keep], high[keep], np.repeat(np.searchsorted(own, owner[once]), counts[once])
    hashes = high.astype(np.uint64) << np.uint64(32) | low
    order = np.argsort(hashes)
    hashes, holder = hashes[order], holder[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
    n_sets = np.diff(np.r_[starts, len(hashes)])
    common = np.repeat(n_sets > 1, n_sets)
    sets, hashes, holder = np.repeat(n_sets, n_sets)[common], hashes[common], holder[common]
    packed = np.empty(len(holder), _SHARED)
    packed["sets"], packed["low"], packed["high"] = np.minimum(sets, MOST_COUNTED), hashes.astype(np.uint32), hashes >> np.uint64(32)
    ids, classes, all_sizes = column("ids", np.int64), column("classes", np.uint64), column("sizes", np.uint32)
    known = np.zeros(len(own), np.uint32)
    known[np.searchsorted(own, owner)] = size
    homes, member_homes = own[holder] % np.uint64(n_homes), classes % np.uint64(n_homes)
    order, member_order = np.argsort(homes, kind="stable"), np.argsort(member_homes, kind="stable")
    rows = []
    for h in np.union1d(homes, member_homes):
        chosen, members = (o[slice(*(np.searchsorted(x[o], h, side) for side in ("left", "right")))]
                           for x, o in ((homes, order), (member_homes, member_order)))
        rows.append((h, ids[members].tobytes(), classes[members].tobytes(), all_sizes[members].tobytes(),
                     own[holder[chosen]].tobytes(), known[holder[chosen]].tobytes(), packed[chosen].tobytes()))
    columns = zip(*rows, strict=True) if rows else [[]] * 7
    types = [pa.int32()] + [pa.binary()] * 6
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in _FOUND.split(", ")])


def _packed(hashes: np.ndarray) -> bytes:
    """48-bit hashes in six bytes each."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    """The hashes that ``_packed`` made ``data`` of."""
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _sketch(hashes: np.ndarray) -> bytes:
    """How many of a set's shared shingles fall into each cell, 255 standing for that many or more."""
    return np.minimum(np.bincount((hashes % np.uint64(CELLS)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8).tobytes()


def _spare(size: int, percent: int) -> int:
    """How many shingles of a set of this size a linked one may lack."""
    return size - ceil(percent * size / 100)


def _index_keys(order: np.ndarray, n_rare: int, spare: int) -> np.ndarray:
    """Index entries of one set: ``order`` holds its shared shingles, rarest first, after ``n_rare`` unshared ones.

    The first shingle that two linked sets share is at most ``spare`` places from the
    start in each. If it is frequent, so are all others they share. The extended prefix of
    2 * spare + 2 places then holds at least spare + 2 of those, with at most ``spare``
    places between them that the other set lacks. Not all neighbours among them can be
    more than ``GAP`` places apart in one set or the other, so some pair is indexed by both.
    """
    hashes = order["high"].astype(np.uint64) << np.uint64(32) | order["low"]
    n_single = int(np.searchsorted(order["sets"], RARE, side="right"))
    single = hashes[:max(0, min(n_single, spare + 1 - n_rare))]
    often = hashes[n_single:max(n_single, 2 * spare + 2 - n_rare)]
    pairs = [_mixed(often[:-g] * _MIX + often[g:]) for g in range(1, GAP + 1) if len(often) > g]
    return np.concatenate([_mixed(single), *pairs])


_SETS = "class long, size int, n_rare int, sketch binary, shingles binary, keys array<long>"


def _index(table: pa.Table, percent: int) -> pa.Table:
    """Order each set's shared shingles and index it, unless too few are shared for any link."""
    holders, sizes, shared = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in
                              (("holders", np.int64), ("holder_sizes", np.uint32), ("shared", _SHARED)))
    by_set = np.argsort(holders, kind="stable")
    held, at = np.unique(holders[by_set], return_index=True)
    rows = []
    for key, chosen in zip(held, np.split(by_set, at[1:]), strict=False):
        size = int(sizes[chosen[0]])
        n_rare, spare = size - len(chosen), _spare(size, percent)
        if n_rare <= spare:
            found = shared[chosen]
            hashes = found["high"].astype(np.uint64) << np.uint64(32) | found["low"]
            keys = np.unique(_index_keys(found[np.lexsort((hashes, found["sets"]))], n_rare, spare)).view(np.int64)
            rows.append((key, size, n_rare, _sketch(hashes), _packed(np.sort(hashes)), keys))
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in _SETS.split(", ")])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which document has which set, and its size."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(c).to_pylist()), t).astype(u)) for c, t, u in (
            ("ids", np.int64, np.int64), ("classes", np.int64, np.int64), ("sizes", np.uint32, np.int32))], ["doc_id", "class", "size"])


def _linked(percent: int):
    """Keep the pairs whose sets overlap enough; all that two sets share is among their shared shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, m, n = (batch.column(c).to_pylist() for c in ("one", "two", "size_a", "size_b"))
            keep = []
            for x, y, a, b in zip(one, two, m, n, strict=True):
                both = np.sort(np.r_[_unpacked(x), _unpacked(y)])
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= percent * (a + b - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _possible(percent: int):
    """Keep the pairs that can link: in no cell do two sets share more than the smaller count there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CELLS) for c in ("one", "two"))
            least = np.minimum(one, two).astype(np.int64)
            most = np.where(least == 255, 1 << 32, least).sum(1)
            both = batch.column("size_a").to_numpy().astype(np.int64) + batch.column("size_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(100 * most >= percent * (both - most)))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` of classes that link.

    Small sketches rule most pairs out, so whole sets travel only for the others.
    """
    def with_sides(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        for name, content in (("a", "one"), ("b", "two")):
            side = sets.select(F.col("class").alias(name), F.col("size").alias(f"size_{name}"), F.col(column).alias(content))
            pairs = pairs.join(side, name)
        return pairs.select("a", "b", "size_a", "size_b", "one", "two")

    left = stored(with_sides(pairs, sets, "sketch").mapInArrow(_possible(percent), "a long, b long"), "pairs")
    needed = left.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    if 2 * left.count() <= FEW_SETS:
        needed = F.broadcast(needed)
    return with_sides(left, sets.join(needed, "class", "left_semi"), "shingles").mapInArrow(_linked(percent), "a long, b long")


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of a class and its key's hub, from different components and of similar size."""
    near = (100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b"))
    found = met.where((F.col("component") != F.col("component_b")) & near)
    return found.select(F.least("class", "class_b").alias("a"), F.greatest("class", "class_b").alias("b")).distinct()


def _hubs(entries: DataFrame, order: Column) -> DataFrame:
    """One class for each index key, the first by ``order``, and how many classes met there."""
    hub = F.min(F.struct(order.alias("order"), "class", "size", "component"))
    return entries.groupBy("key").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1").select(
        "key", F.col("n").alias("met"), *(F.col(f"hub.{c}").alias(f"{c}_b") for c in ("class", "size", "component")))


def _compared_in_blocks(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the classes that are apart from the main component under their keys.

    Those that meet under keys with the same main component are compared with each other
    and with its members in blocks of ``BLOCK`` sets, inside tasks; only links come out.
    """
    cells = entries.groupBy("main", "class").agg(F.max(F.col("component") != F.col("main")).alias("apart"))
    sizes = cells.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    cells = cells.join(sizes, "main").withColumn("block", F.pmod(F.xxhash64("class"), "n_blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    left = cells.where("apart").select("main", "class", F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("apart"))
    right = cells.select("main", "class", every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("apart"))
    both = left.unionByName(right).join(sets.select("class", "size", "shingles"), "class")
    n_tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (both.repartition(n_tasks, "main", "i", "j").sortWithinPartitions("main", "i", "j")
            .mapInArrow(_blocks(percent), "a long, b long"))


def _blocks(percent: int):
    """Compare the sets marked ``apart`` with the others of the same block, one block at a time."""
    def compare(rows: list[tuple]) -> list[tuple[int, int]]:
        one, two = ([r for r in rows if r[0] == side] for side in (True, False))
        if not one or not two:
            return []
        n = [np.array([r[2] for r in side]) for side in (one, two)]
        tokens = [_unpacked(b"".join(r[3] for r in side)) for side in (one, two)]
        shared, columns = np.intersect1d(*tokens), []
        same = np.zeros((len(one), len(two)), np.float32)
        for side, found in zip((one, two), tokens, strict=True):
            row = np.repeat(np.arange(len(side)), [len(r[3]) // 6 for r in side])
            at = np.minimum(np.searchsorted(shared, found), max(0, len(shared) - 1))
            known = shared[at] == found if len(shared) else np.zeros(len(found), bool)
            columns.append((row[known], at[known]))
        for first in range(0, len(shared), 4096):
            parts = []
            for side, (row, at) in zip((one, two), columns, strict=True):
                held = np.zeros((len(side), 4096), np.float32)
                here = (at >= first) & (at < first + 4096)
                held[row[here], at[here] - first] = 1
                parts.append(held)
            same += parts[0] @ parts[1].T
        linked = 100 * same >= percent * (n[0][:, None] + n[1] - same)
        return [(one[i][1], two[j][1]) for i, j in zip(*np.nonzero(linked), strict=True) if one[i][1] != two[j][1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in (
            "main", "i", "j", "apart", "class", "size", "shingles")), strict=True))
        for _, block in groupby(rows, lambda r: r[:3]):
            if links := compare([r[3:] for r in block]):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    return run


def _links(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between classes, as many as it takes for the components of all links, and those components.

    Under each key all classes are compared with one hub. While that leaves many apart from
    the largest component under their key, they are compared with other members of it. In
    the end every class that is still apart is compared with all others under its keys. A
    key whose classes are all in one component can add nothing and is not looked at again.
    """
    index = sets.select(F.explode("keys").alias("key"), "class", "size", "n_rare", F.col("class").alias("component"))
    met = stored(index.drop("n_rare").join(_hubs(index, F.col("n_rare")), "key"), "met")
    links = stored(_verified(_pairs(met, percent), sets, percent), "links")
    index = met.where("met > 2").select("key", "class", "size")  # two classes have just been compared
    last, turn = None, 0
    while True:
        found = connected_components(links)
        entries = index.join(found.withColumnRenamed("vertex", "class"), "class", "left")
        entries = entries.withColumn("component", F.coalesce("component", "class"))
        largest = (entries.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
                   .agg(F.max_by("component", "n").alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
                   .where("n > most"))
        entries = stored(entries.join(largest, "key"), "index")
        index = entries.select("key", "class", "size")
        apart = entries.where("component != main")
        n_apart, n_pairs = apart.agg(F.count("*"), F.sum("n")).first()
        if not n_apart:
            return links, found
        few = n_pairs <= 100 * n_apart or last is not None and n_apart > last / 2
        if few:
            new = _compared_in_blocks(entries, sets, percent)
        else:
            others = _hubs(entries.where("component = main"), F.xxhash64("class", "key", F.lit(turn)))
            new = _verified(_pairs(apart.join(others, "key"), percent), sets, percent)
        links = stored(links.unionByName(new), "links")
        if few:
            return links, connected_components(links)
        last, turn = n_apart, turn + 1


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    The component is the smallest ``doc_id`` that a document reaches over links, itself
    included. A null, empty or blank text has no shingles and no links. Rows without
    ``doc_id`` take part and get the component of the documents they link with, if any.
    ``percent`` must be at least 75, which the index pairs are laid out for.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be between 75 and 100")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + size // BYTES_PER_PART
    dealt = docs.select("doc_id", "text").mapInArrow(_deal(n_parts), _DEALT)
    found = stored(dealt.groupBy("part").applyInArrow(lambda t: _count(t, n_parts), _FOUND), "shingles")
    sets = stored(found.select("home", "holders", "holder_sizes", "shared").groupBy("home").applyInArrow(
        lambda t: _index(t, percent), _SETS), "sets")
    _, joined = _links(sets, percent)

    missing = F.lit(np.iinfo(np.int64).min)
    members = found.select("ids", "classes", "sizes").mapInArrow(_members, "doc_id long, class long, size int")
    members = members.withColumn("doc_id", F.nullif("doc_id", missing))
    classes = members.where("size > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    classes = classes.join(joined.withColumnRenamed("vertex", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("class", "component_id")
    return members.join(named, "class", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all of its own columns.

    Where rows share a ``doc_id`` or have none, each is still judged by its own text, and the
    first row of a group stays.
    """
    keyed, key = with_row_key(docs)
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"), percent)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key))
    return keyed.join(others, key, "left_anti").select(docs.columns)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: how many shingles it has and which group it is in."""
    return near_duplicate_groups(docs)

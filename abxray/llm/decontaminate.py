"""Benchmark decontamination: find passages of test items inside training documents.

The words of all items go into one Aho-Corasick automaton, so each text is walked once
whatever the number of items, and hits are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import filter_texts, free_name, map_texts, stored

WINDOW = 13
# Characters of benchmark text behind one automaton, far more than the usual test sets hold
# together (about 30 bytes of memory each). Only a larger benchmark takes several automata.
AUTOMATON_CHARS = 10_000_000

# ASCII letters and digits and everything beyond ASCII make words.
_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def _words(text: str) -> list[bytes]:
    return text.encode().lower().translate(_SPACED).split()


class _Passages:
    """One automaton over the items' words, each word a number.

    A passage is ``window`` words long, so it holds a whole block of half that length if an
    item is cut into such blocks from its start. The automaton finds the blocks, with one
    node for each word of the benchmark, and the words around a block tell whether the text
    has a whole passage there. Shorter items are looked for as they are.
    """

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[list[str], array]] = []
        holders: dict[tuple[bytes, ...], list[str]] = {}
        for item_id, text in items:
            holders.setdefault(tuple(_words(text)), []).append(item_id)
        places: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for words, ids in holders.items():
            numbers = array("I", [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
            length = self.block if len(words) >= window else len(words)
            for start in range(0, len(words) - length + 1, length) if words else ():
                places.setdefault(tuple(numbers[start:start + length]), []).append((len(self.items), start))
            self.items.append((ids, numbers))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for block, found in places.items():
            self.automaton.add_word(block, (len(block), found))
        if places:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of ``words`` made of passages (start, end), and the items that hold them."""
        stretches, ids = [], set()
        text = tuple([self.numbers.get(w, 0) for w in words])
        for last, (length, found) in self.automaton.iter(text) if text and len(self.automaton) else ():
            for item, start in found:
                holders, numbers = self.items[item]
                first, end = self._around(text, last + 1 - length, numbers, start, length)
                if end - first >= min(self.window, len(numbers)):
                    stretches.append((first, end))
                    ids.update(holders)
        return stretches, ids

    def _around(self, text: tuple[int, ...], at: int, item: array, start: int, length: int) -> tuple[int, int]:
        """The equal words around a block, as far as a passage with the block can reach."""
        reach = max(0, self.window - length) if len(item) >= self.window else 0
        before = after = 0
        while before < min(reach, at, start) and text[at - before - 1] == item[start - before - 1]:
            before += 1
        end, stop = at + length, start + length
        while after < min(reach, len(text) - end, len(item) - stop) and text[end + after] == item[stop + after]:
            after += 1
        return at - before, end + after


@lru_cache(maxsize=1)
def _passages(items: tuple[tuple[str, str], ...], window: int) -> _Passages:
    return _Passages(items, window)


def _scan(items: tuple[tuple[str, str], ...], window: int):
    def of(texts: list[str]) -> tuple[list, list, list]:
        passages = _passages(items, window)
        n_words, hits, found = [], [], []
        for text in texts:
            words = _words(text)
            stretches, ids = passages.find(words)
            n_words.append(len(words))
            found.append(sorted(ids))
            hits.append(_hit_words(text, len(words), stretches))
        return n_words, hits, found

    return of


def _hit_words(text: str, n_words: int, stretches: list[tuple[int, int]]) -> list[dict]:
    """Every word inside a passage: its number and its place in the original text."""
    if not stretches:
        return []
    hit = np.zeros(n_words, bool)
    for first, end in stretches:
        hit[first:end] = True
    return [{"word": i, "start": m.start(), "end": m.end()}
            for i, m in enumerate(_WORD.finditer(text)) if hit[i]]


def _item_groups(benchmark: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items, read partition by partition, in groups that fit one automaton."""
    group, size = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    for item_id, text in rows.distinct().toLocalIterator():
        group.append((item_id, text))
        size += len(text)
        if size >= AUTOMATON_CHARS:
            yield tuple(sorted(group))
            group, size = [], 0
    yield tuple(sorted(group))


_HITS = "n_words bigint, hits array<struct<word: bigint, start: bigint, end: bigint>>, items array<string>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit``, the ``items`` found and the ``hits``.

    A passage is ``window`` consecutive words of an item, or the whole item where it is
    shorter; an item without words is never found. ``hits`` lists every word inside a
    passage with its number and its start and end in the original text. Null texts have
    no words; null items are ignored; repeated items count once. Each row of ``docs`` gives
    one row, also where ``doc_id`` is null or repeated.
    """
    groups = list(_item_groups(benchmark))
    if len(groups) == 1:
        return map_texts(docs, _scan(groups[0], window), _HITS).withColumn("n_hit", F.size("hits").cast("long"))
    # Row numbers are stored with the texts, so every scan sees the same ones.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text"), "numbered")
    return _merged_hits(numbered, groups, window).drop("_row")


def _merged_hits(numbered: DataFrame, groups: list, window: int) -> DataFrame:
    """What several automata find in each row, told apart by ``_row``."""
    parts = [map_texts(numbered, _scan(group, window), _HITS, ("_row", "doc_id")) for group in groups]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("_row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).withColumn("n_hit", F.size("hits").cast("long"))


def contaminated():
    """A twentieth or more of the words lie inside benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, with all of their own columns.

    Each row is judged by its own text, also where rows share a ``doc_id`` or have none.
    """
    groups = list(_item_groups(benchmark))
    if len(groups) == 1:
        def clean(texts: list[str]) -> list[bool]:
            n_words, hits, _ = _scan(groups[0], WINDOW)(texts)
            return [not h or 20 * len(h) < n for n, h in zip(n_words, hits, strict=True)]

        return filter_texts(docs, clean)
    key = free_name(docs, "row_number")
    numbered = stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")
    found = _merged_hits(numbered.select(F.col(key).alias("_row"), "doc_id", "text"), groups, WINDOW)
    return numbered.join(found.where(contaminated()).select(F.col("_row").alias(key)), key, "left_anti").select(docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items, and the verdict."""
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))

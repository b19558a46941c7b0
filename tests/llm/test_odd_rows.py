"""Rows that real corpora hold: shared and missing ids, endless runs, clashing columns (all texts are made up)."""

import time

import pytest
from tokenizers import Tokenizer

from abxray.llm import decontaminate, lines, near_duplicates, packing, pii, repeats

PAGE = " ".join(f"word{i}" for i in range(120))
OTHER = " ".join(f"other{i}" for i in range(90))


@pytest.fixture(scope="module")
def shared_ids(spark):
    """Unrelated texts under one id, and copies without one."""
    rows = [(1, PAGE), (2, PAGE), (2, OTHER), (None, PAGE), (None, "short")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_duplicates_go_by_their_own_text(shared_ids):
    assert sorted(r.text for r in near_duplicates.drop_near_duplicates(shared_ids).collect()) == sorted([PAGE, OTHER, "short"])


@pytest.mark.parametrize("chars", [200_000, 300])
def test_contaminated_rows_go_by_their_own_text(spark, shared_ids, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", chars)
    items = spark.createDataFrame([("a", PAGE), ("b", " ".join(f"item{i}" for i in range(60)))], "item_id string, text string")
    assert sorted(r.text for r in decontaminate.decontaminate(shared_ids, items).collect()) == sorted([OTHER, "short"])


def test_repeated_bytes_with_shared_ids(shared_ids):
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(shared_ids).collect())
    n = len(PAGE)
    assert got == sorted([(1, n, n), (2, n, n), (2, len(OTHER), 0), (0, n, n), (0, 5, 0)])


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b c", "\n" * 30_000, "x" + " " * 25_000 + "\n" + "\x1c y", " " * 20_001 + "<|endoftext|> "])
def test_endless_white_space_is_tokenised_alike(text):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = next(packing.encode([text], packing.read_ranks()))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]


def test_endless_digits_take_no_time():
    started = time.monotonic()
    assert pii.spans_of("0" * 5000 + ".1.1.1")[0]["kind"] == "ip"
    assert pii.spans_of("7" * 1_000_000 + " 10.0.0.1") == [{"kind": "ip", "start": 1_000_001, "end": 1_000_009, "score": 0.6}]
    assert time.monotonic() - started < 20


def test_context_decides_on_account_numbers():
    number = "DE89 3704 0044 0532 0130 00"  # the example number of the public format description
    kinds = [[s["kind"] for s in pii.spans_of(text) if s["kind"] == "iban"] for text in (f"Pay to the account {number} soon", f"Part {number} is out of stock")]
    assert kinds == [["iban"], []]


def test_columns_with_clashing_names_stay(spark):
    df = spark.createDataFrame([(1, "mail me@example.org now", "a", "b", "c")], "doc_id long, text string, original string, holder string, dropped string")
    assert pii.redact(df).first().asDict() == {"doc_id": 1, "text": "mail <email> now", "original": "a", "holder": "b", "dropped": "c"}
    assert lines.drop_repeated_lines(df).select(df.columns).collect() == df.collect()

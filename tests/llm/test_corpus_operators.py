"""The text operators against brute-force versions on small rows built here (all texts are made up)."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from abxray.llm import decontaminate, html, lines, near_duplicates, packing, pii, quality, repeats, rules, toxicity
from abxray.llm.components import connected_components
from abxray.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, n_words string"  # n_words clashes with an added column on purpose


def words(seed, n, vocabulary=5000):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(vocabulary)}x" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 200)
    near = [" ".join(base[:k] + ["Changed"] + base[k + 1:]) for k in range(20, 180, 8)]
    line = "All of these pages end with the very same line of text."
    return [None, "", "  \n ", "one two", "ONE  two", "a a a a a a a a", "a a a a a a a", " ".join(base), " ".join(base).upper(), *near,
            *(" ".join(words(s, 60)) + f"\n{line} \n" + " ".join(words(s + 99, 30)) for s in range(8)),
            " ".join(words(5, 3000)), "é" * 300, "é" * 150 + "b" * 260, " ".join(words(5, 900))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = rows(near_duplicates.near_duplicate_groups(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == \
        [(len(s), g) for s, g in zip(sets, group, strict=True)]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_lines_stay_only_in_the_last_document(docs, texts):
    found = rows(lines.drop_repeated_lines(docs))
    holders = [i for i, t in enumerate(texts) if t and "very same line" in t]
    assert [found[i].n_dropped for i in holders] == [1] * 7 + [0]
    assert found[holders[0]].text == "\n".join(x for k, x in enumerate(texts[holders[0]].split("\n")) if k != 1)
    assert (found[0].text, found[0].n_lines, found[1].n_lines, found[2].text) == ("", 1, 1, texts[2])


def test_repeated_rows_count_as_one_document(spark):
    line = "All of these pages end with the very same line of text."
    two = spark.createDataFrame([(i, line) for i in (1, 1, 1, 2, 2)], "doc_id long, text string")
    assert [r.n_dropped for r in lines.drop_repeated_lines(two).collect()] == [0] * 5
    five = spark.createDataFrame([(i, f"{line}\nx") for i in (1, 1, 2, 3, 4, 5)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_dropped, r.text) for r in lines.drop_repeated_lines(five).collect()) == [
        (i, 1, "x") for i in (1, 1, 2, 3, 4)] + [(5, 0, f"{line}\nx")]


def test_removed_bytes_match_counting_all_strings(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    found = rows(repeats.remove_repeats(docs))
    for i, t in enumerate(raw):
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        assert bytes(found[i].kept) == bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert (found[i].n_bytes, found[i].n_removed) == (len(t), sum(gone))
        assert found[i].n_spans == len([x for x in bytes(gone).split(b"\0") if x])


def test_a_passage_of_many_documents_is_spread_over_tasks(spark, docs, texts, monkeypatch):
    passage = " ".join(words(77, 60))
    made = [(i, f"{' '.join(words(i, 9))} {passage} {' '.join(words(i + 999, 9))}", "x") for i in range(1000, 1300)]
    many = docs.unionByName(spark.createDataFrame(made, SCHEMA))
    whole = rows(repeats.repeated_text_report(many))
    dealt = []
    spread = repeats.spread_edges
    monkeypatch.setattr(repeats, "EDGES_PER_KEY", 3)
    monkeypatch.setattr(repeats, "spread_edges", lambda edges: dealt.append(spread(edges)) or dealt[0])
    assert rows(repeats.repeated_text_report(many)) == whole
    sizes = dealt[0].groupBy("key").agg(F.count("*").alias("n"), F.countDistinct("edge").alias("n_edges"))
    assert sizes.where("n > 3 and n_edges > 1").count() == 0
    test_removed_bytes_match_counting_all_strings(docs, texts)


def test_suffix_array_orders_all_suffixes():
    chosen = random.Random(3)
    for _ in range(2000):
        text = [chosen.randint(1, chosen.choice([1, 2, 4])) for _ in range(chosen.randint(0, 20))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_packing_is_gapless_and_holds_the_tokenizer_ids(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).collect()
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        ids = np.array(tokenizer.encode(texts[p.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
        by_sequence[p.sequence_id].append((p.offset, p.length))
    total = sum(p.length for p in pieces)
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
    least = max(-(-total // 1024), sum(p.length > 512 for p in pieces))
    assert len(by_sequence) <= 11 / 9 * least + 1  # what best-fit decreasing promises
    sequences = packing.token_sequences(docs, packing.pack_documents(docs))
    assert sum(len(r.ids) for r in sequences.collect()) == total


def test_white_space_runs_are_tokenised_alike():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a  b \n c\t\td  ", "  x", "it's 12 o'clock!!  \n\n", "<|endoftext|>   y", "a <|endoftext|> b  <|endoftext|>"):
        assert next(packing.encode([text], packing.read_ranks())).tolist()[:-1] == tokenizer.encode(text, add_special_tokens=False).ids


def test_benchmark_passages_are_found_at_their_place(spark):
    item = words(11, 20)
    text = "Before, that: " + ", ".join(item[2:17]).upper() + " - after"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here"), (4, "x ONLY-three Words y")], "doc_id long, text string")
    items = spark.createDataFrame([("b", " ".join(item)), ("a", "only three words"), ("a", None), (None, "nothing")], "item_id string, text string")
    found = rows(decontaminate.benchmark_hits(docs, items))
    assert [found[i].n_hit for i in (1, 2, 3, 4)] == [15, 0, 0, 3] and found[4]["items"] == ["a"]
    assert text[found[1].hits[0].start:found[1].hits[-1].end] == ", ".join(item[2:17]).upper()
    assert [r.doc_id for r in decontaminate.decontaminate(docs, items).orderBy("doc_id").collect()] == [2, 3]


def test_large_benchmarks_give_each_row_its_own_hits(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "only three words"), (None, "x"), (1, "two words"), (1, "only three words, two words"), (2, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "only three words"), ("b", "two words"), ("c", "not there")], "item_id string, text string")
    found = sorted(map(str, decontaminate.benchmark_hits(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", 1)
    assert sorted(map(str, decontaminate.benchmark_hits(docs, items).collect())) == found and len(found) == 5


def test_personal_data_needs_its_checksum():
    # Made-up addresses and numbers.
    text = "Mail joe.x@mail.example.com or +1 (212) 555-0100, card 4539 1488 0343 6467, not 4539 1488 0343 6468; 10.0.0.255 10.0.0.256"
    text += " IBAN GB82 WEST 1234 5698 7654 32"
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in pii.spans_of(text)] == [
        ("email", "joe.x@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"),
        ("phone", "+1 (212) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert pii.spans_of("") == []


def test_main_text_leaves_out_everything_around_it():
    page = ("<html><head><title>t</title></head><body><nav><a href=a>Menu</a></nav><div class='side-bar sidebar'><p>Side</div>"
            "<h1>A  title</h1><p>First &amp; <b>bo</b>ld<p>Second<script>var t='</p>';</script><form>Name</form>"
            "<div id=comments><p>Great!</div><footer>c</footer>")
    assert html.main_text(page) == "A title\nFirst & bold\nSecond"
    assert html.main_text("") == "" and html.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("page", [
    "<head><title>t</title><meta charset=utf-8><script>'<p>'</script><body><p>One<p>Two",
    "<head><title>t</title><link rel=x><p>One<p>Two",
    "<head><title>t</head><body><p>One<p>Two",
    "<p>One <svg class='i'/><p>Two",
    "<p>One <svg><path d='M0'/><p>Two<svg><text>s</text></svg>",
    "<p>One<iframe src='x' /><!--><p>Two<!-- c -->",
])
def test_missing_end_tags_cost_no_text(page):
    assert html.main_text(page) == "One\nTwo"


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>One<p>Two</main><div class=sidebar><p>Side</div></div>",
    "<body><form id=f><div class='has-sidebar'><article><p>One<p>Two</article><div class='ad'>Buy</div></div></form>",
    "<form><p>One<p>Two<div id=comments><p>Much longer than the article.</div></form><p>x",
    "<p>One<p>Two<div id=comments><article class='comment-body'><p>Much longer than the article.</article></div>",
])
def test_wrappers_around_the_article_are_read(page):
    assert html.main_text(page) == "One\nTwo" + "\nx" * page.endswith("x")


def test_every_block_of_the_main_text_is_kept():
    article = "<article><h1><a href=a>Head</a></h1><p>It is <a href=b>R&amp;D&amp;R&amp;D</a> so<ul><li><a href=c>Source</a></ul></article>"
    assert html.main_text(f"<p>Before{article}<p>After") == "Head\nIt is R&D&R&D so\nSource"
    advert = "<div class=ad>Buy</div>" * 3
    page = f"<nav>Menu</nav><h1>Head</h1>{advert}<p>{'Long text. ' * 20}</p>{advert}<p><a href=a>Source</a><p>End<footer>f</footer>"
    assert html.main_text(page).split("\n") == ["Head", ("Long text. " * 20).strip(), "Source", "End"]


def test_text_lengths_decide_without_an_article_element():
    text, more = "This is the flowing text of a page. " * 4, "And more of it comes later on. " * 5
    page = ("<div>Home | News | Contact</div><div>Home</div><div>About us</div><h1>Head</h1><p>By someone"
            f"<div>{text}</div><div>Short</div><p>{more}<p>End.<div>Back to top</div><p>© 2024 Example Ltd. All rights reserved.")
    assert html.main_text(page).split("\n") == ["Head", "By someone", text.strip(), "Short", more.strip(), "End."]
    teaser = "<article><a href=a>Read this</a></article>"
    assert html.main_text(teaser + page + teaser) == html.main_text(page)
    assert html.main_text(f"<article>{page}</article>").startswith("Home | News")
    assert html.surge_and_dive([]) == (0, 0) and html.main_text(teaser) == "Read this"


def test_passages_match_looking_at_every_window():
    chosen = random.Random(4)
    for window in (1, 2, 5, 13):
        items = [(str(i), " ".join(chosen.choice("abc") for _ in range(chosen.randrange(0, 40)))) for i in range(12)]
        texts = [" ".join(chosen.choice("abcd" if k % 2 else "abc") for _ in range(chosen.randrange(0, 60))) for k in range(60)]
        texts += [" ".join(["x", items[k][1], "y", items[k][1][5:]]) for k in range(12)]
        n_words, hits, found = decontaminate._scan(tuple(items), window)(texts)
        for text, n, hit, ids in zip(texts, n_words, hits, found, strict=True):
            held, covered, words = set(), set(), text.split()
            for item_id, item in items:
                parts = item.split()
                for s in range(max(1, len(parts) - window + 1) if parts else 0):
                    part = parts[s:s + window]
                    for at in range(len(words) - len(part) + 1):
                        if words[at:at + len(part)] == part:
                            held.add(item_id)
                            covered.update(range(at, at + len(part)))
            assert (n, [h["word"] for h in hit], ids) == (len(words), sorted(covered), sorted(held))


def test_rules_count_and_stay_monotone():
    assert rules.text_statistics("a b c a b c #\nx\nx\n \n")[0] == [9, 9, 1, 1, 6]
    x = np.random.default_rng(0).random((600, len(rules.FEATURES)))
    model = rules.fit_trees(x, (x[:, 2] < 0.5).astype(float))
    grid = np.repeat(x[:1], 50, axis=0)
    grid[:, 2] = np.linspace(0, 1, 50)
    score = model.probability(grid)
    assert (np.diff(score) <= 1e-12).all() and score[0] > 0.8 > 0.2 > score[-1]


@pytest.mark.parametrize("model", [quality, toxicity])
def test_classifiers_learn_a_planted_sign_and_score_any_text(model):
    # "zzqk" stands for what marks a class; it is not a real word.
    made = [" ".join(words(s, 80) + ["plain ", "zzqk zzqk "][s % 2].split() * 2 + words(s + 500, 40)) for s in range(300)]
    target = np.arange(300) % 2
    weights = model.fit(made[:200], target[:200].astype(np.float32))
    score = model.probabilities(weights, made[200:])
    assert ((score >= 0.5) == target[200:]).mean() > 0.9
    odd = model.probabilities(weights, ["", " ", "a" * 5000, made[0]])
    assert ((odd >= 0) & (odd <= 1)).all()
    assert np.allclose(odd[3], model.probabilities(weights, [made[0]])[0], atol=1e-4)


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for made in (near_duplicates.near_duplicate_groups(empty), lines.drop_repeated_lines(empty), repeats.remove_repeats(empty),
                 packing.pack_documents(empty), decontaminate.benchmark_hits(empty, items), pii.find_personal_data(empty)):
        assert made.count() == 0


def test_kept_bytes_digest(docs, texts):
    report = rows(repeats.repeated_text_report(docs))
    assert report[0].kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_sketches_rule_out_no_pair_that_links():
    chosen = np.random.default_rng(8)
    pool = chosen.integers(0, 1 << 48, 60_000).astype(np.uint64)
    for size, same in ((40, 36), (400, 350), (50_000, 44_000), (400, 60), (40, 3)):
        one, two = pool[:size], pool[size - same:2 * size - same]
        batch = pa.RecordBatch.from_pydict({"a": [1], "b": [2], "size_a": [size], "size_b": [size],
                                            "one": [near_duplicates._sketch(one)], "two": [near_duplicates._sketch(two)]})
        kept = sum(len(b) for b in near_duplicates._possible(75)([batch]))
        assert kept == (100 * same >= 75 * (2 * size - same))

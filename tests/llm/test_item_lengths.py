"""Benchmark items of a few and of thousands of words, and documents without language labels."""

import random

import corpus_pipeline
import pyarrow as pa
from headline_engine.llm.decontamination import Probe, benchmark_matches
from headline_engine.llm.words import word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(count)]


def changed(item, share, seed):
    """The item with that share of its words replaced, dropped or followed by a new one."""
    draw, copy = random.Random(seed), list(item)
    for place in sorted(draw.sample(range(len(item)), int(share * len(item))), reverse=True):
        copy[place : place + draw.randint(0, 1)] = words(place, draw.randint(0, 1))
    return copy


def test_short_and_very_long_items_are_found(spark):
    items = {n: words(n, n) for n in (2, 3, 4, 97, 700, 3000)}
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    around, rows, want = words(99, 400), [], set()
    for n, item in items.items():
        rows += [(10 * n, item), (10 * n + 1, changed(item, 0.15, n)), (10 * n + 2, changed(item, 0.5, n))]
        want |= {(10 * n, n)} if n > 2 else set()
        want |= {(10 * n + 1, n)} if n > 2 else set()
    docs = [(i, " ".join(around[: i % 300] + body + around[300:]), None, "s", 0) for i, body in rows]
    docs.append((1, " ".join([*items[3][:2], "other", *items[4][:3]]), None, "s", 0))
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_matches(spark.createDataFrame(docs, DOCS), bench).collect()}
    assert found == want | {(10 * n + 2, n) for n in (3, 4) if " ".join(items[n]) in dict((d[0], d[1]) for d in docs)[10 * n + 2]}


def test_walks_start_only_where_word_pairs_are_left(monkeypatch):
    item = words(5, 40)
    probe = Probe([(7, word_hashes(pa.array([" ".join(item)]), plain=True)[0])], 0.2)
    walked, samples = [], Probe.samples

    def counted(seen, coins, starts, length):
        walked.append(len(starts))
        return samples(seen, coins, starts, length)

    monkeypatch.setattr(Probe, "samples", staticmethod(counted))
    # The item's own words in another order, and the item with every fifth word replaced, which parts the most pairs.
    shuffled = random.Random(1).sample(item * 50, 2000)
    replaced = [f"new{n}" if n % 5 == 2 else word for n, word in enumerate(item)]
    assert list(probe.matches(*word_hashes(pa.array([" ".join(shuffled)]), plain=True))) == []
    assert sum(walked) == 0
    found = list(probe.matches(*word_hashes(pa.array(["", " ".join(shuffled + replaced)]), plain=True)))
    assert [(row, n, edits) for row, n, edits, _ in found] == [(1, 0, 8)]
    assert 0 < sum(walked) < 40


def test_documents_without_labels_stay(spark):
    rows = [(1, "Some words", None, "a", 10), (2, "1234 !", None, "a", 6), (3, None, None, "a", 0), (4, "слова", None, None, 5)]
    for some, kept in ((rows, {1, 4}), ([], set())):
        got = corpus_pipeline.with_language(spark, spark.createDataFrame(some, DOCS), "")
        assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r["doc_id"] for r in got.collect()} == kept

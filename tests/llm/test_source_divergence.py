"""Divergence of sources on small made-up documents against plain counting with exact integers."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from headline_engine.llm import source_divergence as module
from headline_engine.llm.source_divergence import _added, _partial_counts, source_divergence

SHAPE = "term string, doc_id long, text string, lang string, source string, item int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_divergence(rows, least, top):
    uses, held, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((r[2], r[3] or "", r[4] or "") for r in rows):
        terms = Counter(TERM.findall(lowered(text)))
        uses[lang, source].update(terms)
        held[lang].update(terms.keys())
        langs[lang].add(source)
    found = set()
    for lang, sources in langs.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def rates(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = rates(sum((uses[lang, s] for s in sources), Counter()))
        each = {s: rates(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(each[s][t] - each[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(whole[t] - each[s][t], t.encode()) for t in kept if uses[lang, s][t] and each[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, i.decode(), -v, n) for n, (v, i) in enumerate(items, 1)}
    return found


def made_up_documents(seed, count):
    draw = random.Random(seed)
    pool = ["Été", "ÉTÉ", "naïve", "it's", "x", "X", "a1b", "日本", "e-mail", " ", "😀"] + [f"w{chr(97 + n)}" for n in range(25)]
    rows = []
    for n in range(count):
        lang = draw.choice(["en", "fr", None, "", "xx"] if n % 9 else ["rare"])
        size = 0 if lang == "xx" else draw.choice([0, 3, 30])
        text = draw.choice([" ", "\n", ", ", "\x00"]).join(draw.choices(pool[: 8 + n % 28], k=size))
        rows.append(("clash", n, draw.choice([text, text, text, None]), lang, draw.choice(["a", "b", "ç", None, ""]), 1))
    return rows + rows[:15] + [("clash", 9_999, "Wa wb " * 200_000, "en", "long", 1)]


@pytest.mark.parametrize("terms, sources", [(2048, 512), (4, 2)])
def test_divergence_equals_plain_counting(spark, monkeypatch, terms, sources):
    """Also with many shards and blocks, as large tables have them."""
    monkeypatch.setattr(module, "SHARD_TERMS", terms)
    monkeypatch.setattr(module, "BLOCK_SOURCES", sources)
    rows = made_up_documents(terms, 260)
    got = source_divergence(spark.createDataFrame(rows, SHAPE).repartition(3), least=6, top=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert set(found) == plain_divergence(rows, 6, 5)
    assert len(set(found)) == len(found)


def test_partial_counts_are_passed_on_when_many_are_held(monkeypatch):
    rows = [[v or "" for v in r[2:5]] for r in made_up_documents(5, 90)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["text", "lang", "source"])
    totals = []
    for held_bytes, held_rows in ((1 << 40, 1 << 40), (256, 20)):
        monkeypatch.setattr(module, "HELD_BYTES", held_bytes)
        monkeypatch.setattr(module, "HELD_ROWS", held_rows)
        parts = list(_partial_counts(iter([batch.slice(0, 50), batch.slice(50)])))
        sums = _added([pa.Table.from_batches([p]) for p in parts])
        totals.append((len(parts), sorted(zip(*sums.to_pydict().values()))))
    assert totals[0][0] < totals[1][0] and totals[0][1] == totals[1][1]


def test_tables_without_shared_terms(spark):
    assert source_divergence(spark.createDataFrame([], SHAPE)).count() == 0
    rows = [("clash", 1, None, "en", "a", 1), ("clash", 2, "one", "en", "b", 1), ("clash", 3, "", "fr", "a", 1)]
    got = source_divergence(spark.createDataFrame(rows, SHAPE))
    assert sorted(map(tuple, got.collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]

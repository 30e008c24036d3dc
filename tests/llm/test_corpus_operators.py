"""Operators for training text on small made-up rows, odd ones included, against brute force."""

import base64
import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from headline_engine.llm import languages, surrogates, toxicity
from headline_engine.llm.archive_records import derive_records, digest, intact, record_bytes
from headline_engine.llm.decontamination import benchmark_matches, without_benchmark
from headline_engine.llm.mixing import mix_sources, repeated
from headline_engine.llm.near_duplicates import BAND_ROWS, BANDS, LONG_SKETCH, _close_pairs, near_duplicates
from headline_engine.llm.page_text import extract_text, main_text
from headline_engine.llm.surrogates import redrawn_values, replace_personal_data, surrogate
from headline_engine.llm.url_filters import judge_urls, spread

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + draw.choice("klmnopqr") + str(draw.randrange(40)) for _ in range(count)]


def components(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), None, "", " \t\n", "one two", "ONE  two", "one two three"]
    for seed in range(24):
        copy, draw = list(base), random.Random(seed)
        for _ in range(1 + seed % 8):
            copy[draw.randrange(120)] = f"new{seed}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(seed, 60)) for seed in range(50, 56)]
    rows = [(100 - n, t, "clash") for n, t in enumerate(texts)]
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    wanted = components(sets, linked)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), wanted[i], wanted[i] == i) for i, s in sets.items()
    }


def test_a_pair_comes_from_the_first_bucket_it_shares():
    # The short codes agree everywhere, the keys only from the second band on.
    members = pd.DataFrame({
        "doc_id": [1, 2], "block": 0, "component": [1, 2], "n_shingles": 50, "sketch": [bytes(BANDS * BAND_ROWS)] * 2,
        "long_sketch": [bytes(LONG_SKETCH)] * 2, "bands": [np.arange(BANDS), np.array([99, *range(1, BANDS)])],
    })
    assert [len(_close_pairs(0.85, (band, 7, 0, 0), members)) for band in (1, 2)] == [1, 0]


def test_benchmark_items_are_found_after_edits(spark):
    item, other = words(7, 40), words(8, 25)
    edited = item[:10] + ["extra"] + item[11:25] + item[26:]
    texts = [" ".join(words(9, 300) + item + words(10, 50)), " ".join(words(11, 30) + edited), " ".join(item[:20]).upper(), None, ""]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "a b")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(docs, bench).collect()} == {(0, 1, 0), (1, 1, 2)}
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == {2, 3, 4}
    assert benchmark_matches(docs, bench.limit(0)).count() == 0


def fewest_edits(item, text):
    """Word edits between the item and the nearest run of words in the text, by the full table."""
    row = [0] * (len(text) + 1)
    for n, word in enumerate(item, 1):
        last, row = row, [n]
        for k, other in enumerate(text, 1):
            row.append(min(last[k] + 1, row[-1] + 1, last[k - 1] + (word != other)))
    return min(row)


@pytest.mark.parametrize("size", [5, 10, 20, 50, 100])
def test_items_with_the_most_edits_allowed_are_found(spark, size):
    draw, items, texts = random.Random(size), [], []
    for n in range(150):
        item = [f"w{n}x{k}" for k in range(size)]
        copy = list(item)
        for place in sorted(draw.sample(range(size), size // 5), reverse=True):
            copy[place : place + draw.randrange(2)] = ["new"] * draw.randrange(2)
        items.append(item)
        texts.append(words(n, 30) + copy + words(n + 500, 30))
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(docs, bench).collect()}
    assert len(found) >= 0.97 * len(items)
    assert found == {(n, m): fewest_edits(items[m], texts[n]) for n, m in found}


def test_url_rules_and_spread_distrust(spark):
    link = '<a class="x" href="https://{}/p">to</a>'.format
    rows = [
        (1, "https://A.net/x?q", None), (2, "http://a.example.net/en/1#t", ""), (3, "http://example.com/de/1", ""),
        (4, "x.org/fr/", ""), (5, None, None), (6, "http://w.org/fr/1", link("good.org")), (7, "http://bad.org/z", link("a.net")),
        (8, "http://good.org/z", ""), (9, "http://notexample.com/de/1", ""),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("a.net", "/x", "net/", "block"), 2: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.com", "/de/1", "example.com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("w.org", "/fr/1", "org/fr/", "allow"), 7: ("bad.org", "/z", None, "block"), 8: ("good.org", "/z", None, "allow"),
        9: ("notexample.com", "/de/1", None, "allow"),
    }


def test_small_scores_add_up_where_they_meet(spark):
    links = [("hub", f"h{n}", 1) for n in range(700)] + [(f"h{n}", "end", 1) for n in range(700)]
    seeds = spark.createDataFrame([("hub",)], "host string")
    found = {r.host: r.score for r in spread(seeds, spark.createDataFrame(links, "source string, target string, links long")).collect()}
    assert found["end"] == pytest.approx(0.36) and len(found) == 702


def test_surrogates_keep_format_and_distinctness(spark):
    # Made-up personal data.
    text = "Mail Jo.Doe1@mail.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111, from 10.20.30.40. Mrs Maria Miller met Ms Miller."
    docs = spark.createDataFrame([(1, text, 5), (2, "again jo.doe1@mail.example.com", 6), (3, "Version 2.0 of 3 texts.", 7), (4, None, 8), (5, "", 9)], "doc_id long, text string, replaced int")
    found = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert (found[3].text, found[4].text, found[5].text, found[3].replaced) == ("Version 2.0 of 3 texts.", None, "", 0)
    new = found[1].text
    for value in ("Doe1", "555-0100", "4111 1111", "10.20.30.40", "Miller"):
        assert value not in new
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, card \d{4} \d{4} \d{4} \d{4}, from", new)
    assert re.search(r"Mrs \w+ (\w+) met Ms \1\.", new)
    assert re.search(r"\S+@\S+", new)[0].lower() == found[2].text.split()[1].lower()


def test_every_text_with_personal_data_is_looked_at():
    # Made-up personal data.
    texts = [
        "from 8.8.8.8 on", "Господин Орлов", "Госпожа Белова", "an Señora Vega", "a@b.example", "key:\u00a0'abcdefghijklmnopqrst'", "٣٣٣-٣٣٣-٣٣٣٣",
        "Prof. Dr. Weber", "Anna Vega", "token=abcdefghijklmnopqrst", "use sk-abcdefghijklmnop",
    ]
    assert all(surrogates.PATTERN.search(text) for text in texts)
    assert all(surrogates._hinted(pa.array(texts)))
    assert surrogates._hinted(pa.array(["nothing to see here", None])) == [False, False]


@pytest.mark.parametrize("name, parts", [
    ("Dr Rosa Lopez", ["Rosa", "Lopez"]), ("Prof. Dr. R. Lopez Vega", ["Lopez", "Vega"]), ("Anna Maria Lopez", ["Anna", "Maria", "Lopez"]),
    ("John F. Kent", ["John", "Kent"]), ("Mr O'Hara", ["O'Hara"]), ("Miss Anna", ["Anna"]),
])
def test_names_are_found_whole(name, parts):
    assert [value for _, _, _, value in surrogates.entities(f"There {name} was.")] == parts


@pytest.mark.parametrize("key", [b"key", b"other", b"third"])
def test_given_names_stay_apart(key):
    for names in surrogates.GIVEN.values():
        drawn = [surrogate(key, "given", name) for name in names]
        assert sorted(drawn) == sorted(names) and all(a != b for a, b in zip(names, drawn))


def test_values_that_share_a_surrogate_draw_again(spark):
    values = [("phone", "111", "999"), ("phone", "222", "999"), ("phone", "333", "111"), ("phone", "444", "555")]
    found = redrawn_values(spark.createDataFrame(values, "kind string, value string, drawn string"), b"key").collect()
    assert {r.value for r in found} >= {"222", "333"} and all(r.attempt > 0 for r in found)
    assert surrogate(b"key", "card", "4111111111111111") != surrogate(b"key", "card", "4111111111111111", 1)


def test_mix_reaches_targets_and_stops_at_three_times(spark):
    rows = [(n, "w " * (1 + n % 7), ["a", "b", "c"][n % 3]) for n in range(6000)] + [(6000, "x y", None), (6001, None, "a"), (6002, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    sums = {r.source: r for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()}
    assert abs(sum(r.target for r in sums.values()) - sum(r.size for r in sums.values())) < 1e-6
    assert sums[None].taken == 6 and sums["d"].target == 0
    assert all(abs(sums[s].taken - sums[s].target) < 0.06 * sums[s].target for s in "abc")
    assert mixed.where("taken > 3 * size").count() == 0
    assert repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_language_on_held_out_texts(spark, sf_dir):
    found = languages.document_languages(spark, sf_dir).where("held_out")
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    network = languages.ByteNetwork(["en", "fr"])
    assert {(r.lang_pred, r.score) for r in languages.identify(odd, network).collect()} == {("und", 0.0)}


def test_toxic_texts_are_told_from_clean_ones(spark):
    # Made-up texts: "vile" and "foul" stand for insults.
    def rows(start):
        return [(n, " ".join(words(n, 40) + (["Vile!!", "foul"] if n % 4 == 0 else [])), int(n % 4 == 0), n % 2) for n in range(start, start + 400)]

    shape = "doc_id long, text string, toxic int, quality int"
    seen, unseen = spark.createDataFrame(rows(0), shape), spark.createDataFrame([*rows(1000), (1, None, 0, 0), (2, "", 0, 0)], shape)
    chain = toxicity.train(seen, seen.drop("text"), ["quality", "toxic"])
    found = toxicity.score_toxicity(unseen, chain).withColumnRenamed("toxic", "p").join(unseen, "doc_id")
    assert found.where((F.col("p") >= 0.5) != (F.col("toxic") == 1)).count() == 0 and found.count() == 402


def test_page_text_keeps_the_article_only(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><li><a href='/'>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><header><h1>Head &amp; line</h1></header><p>One\n  two<b> three</b>.<p>Four.</article>"
        "<section id=comments><p>A reader says, at length, that this is wrong.</p></section><footer>&copy; x</footer>"
    )
    assert main_text(page) == "Head & line\nOne two three.\nFour."
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<script>never closed"), (5, "x", "plain, text.")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1][1] == len(found[1][0]) and found[2] == found[3] == found[4] == ("", 0) and found[5][0] == "plain, text."


STORY = "<p>{}</p>".format("The river rose again on Monday, the town said, and two bridges were shut; more rain is due. " * 2) * 3


@pytest.mark.parametrize("page, kept, dropped", [
    # Teasers are article elements, the story is not.
    (f"<body><div class=story><h1>Flood</h1>{STORY}</div><article class=card><h3>Tip</h3><p>Read this too.</p></article>", ["Flood", "river"], ["Tip", "Read"]),
    # Parts without punctuation beside the story.
    (f"<body><div class=w-1/2><h2>Flood</h2>{STORY}<ul><li>Bridge one<li>Bridge two</ul><table><tr><td>North</table></div>", ["Flood", "Bridge one", "Bridge two", "North"], []),
    # Class words on what holds the whole page.
    (f"<body class='has-sidebar sidebar'><div class='no-sidebar'>{STORY}<div class=sidebar><p>Sign up, now.</p></div></div>", ["river"], ["Sign"]),
    (f"<body><article><header><h1>Flood</h1></header><div>{STORY}</div></article><div><a>Home</a></div>", ["Flood", "river"], ["Home"]),
])
def test_page_text_follows_the_text_not_the_tags(page, kept, dropped):
    text = main_text(page)
    assert all(part in text for part in kept) and not any(part in text for part in dropped)


def test_archive_records_refer_to_their_response(spark):
    body = "<p>Caf&eacute;</p><script>x</script>".encode()
    rows = [("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", digest(body), b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body), (None, None, None, None, None)]
    found = record_bytes(derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, content binary"))).collect()
    meta, text = sorted((r for r in found if r.refers_to), key=lambda r: r.warc_type, reverse=True)[0], next(r for r in found if r.refers_to and r.warc_type == "conversion")
    assert len(found) == 4 and text.content == "Café" and text.source_digest == digest(body) and text.concurrent_to == meta.record_id
    assert b"sourceHeader: HTTP/1.1 200 OK\r\nsourceHeader: Content-Type: text/html\r\n" in bytes(meta.record)
    assert "payloadIntact: yes" in meta.content and b"Content-Length: 5\r\n\r\nCaf\xc3\xa9\r\n\r\n" in bytes(text.record)


def test_payloads_are_checked_by_the_digest_they_name():
    sha256, md5 = hashlib.sha256(b"page"), hashlib.md5(b"page")
    right = [digest(b"page"), f"sha256:{sha256.hexdigest()}", f"SHA-256:{base64.b64encode(sha256.digest()).decode()}", f"md5:{md5.hexdigest().upper()}"]
    assert [intact(stated, b"page") for stated in right] == ["yes"] * 4
    assert [intact(stated, b"other") for stated in right] == ["no"] * 4
    assert [intact(stated, b"page") for stated in ("crc32:00000000", "sha1:abc", "")] == ["unknown"] * 3


@pytest.mark.parametrize("table", ["sf0.001"])
def test_pipeline_drops_copies_and_keeps_columns(spark, data_root, table):
    done = corpus_pipeline.run(spark, f"{data_root}/{table}")
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    assert done.columns == docs.columns and 0 < done.select("doc_id").distinct().count() < docs.count()

"""Round trips and brute-force Python versions of the ingest and scoring jobs."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.operators import cleaning
from tests.word_scorer import WordScorer
from headline_engine.plans import ingest, refinement
from headline_engine.plans.analysis import update_silver
from headline_engine.sources import messages, tables
from headline_engine.streaming.feeds import kept_articles

FIELDS = schemas.RECORD_FIELDS
WHITE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    return f"{data_root}/{request.param}"



def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def test_decode_messages_matches_python_json(spark, sf_dir):
    raw = tables.news_messages(spark, sf_dir).collect()
    got = {(r.partition, r.offset): r for r in ingest.decode_messages(spark, sf_dir).collect()}
    assert len(got) == len(raw)
    for m in raw:
        obj = _decode(m.value) or {}
        row = got[(m.partition, m.offset)]
        assert row.key_text == (None if m.key is None else bytes(m.key).decode("utf-8"))
        assert tuple(getattr(row, f) for f in FIELDS) == tuple(_text(obj.get(f)) for f in FIELDS)


def test_message_quarantine_matches_python(spark, sf_dir):
    expected = {}
    for m in tables.news_messages(spark, sf_dir).collect():
        obj = _decode(m.value)
        key = None if m.key is None else bytes(m.key).decode("utf-8")
        if m.value is None:
            reason = "null_value"
        elif obj is None:
            reason = "bad_json"
        elif not _text(obj.get("article_id")):
            reason = "missing_id"
        elif key is None or key != _text(obj.get("article_id")):
            reason = "key_mismatch"
        else:
            continue
        expected[(m.partition, m.offset)] = reason
    got = {(r.partition, r.offset): r.reason for r in ingest.message_quarantine(spark, sf_dir).collect()}
    assert got == expected


def test_encode_decode_round_trip_whole_bronze(spark, sf_dir):
    bronze = tables.bronze_news(spark, sf_dir)
    encoded = messages.encode(bronze).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    back = messages.decode(encoded).select(*FIELDS)
    assert back.exceptAll(bronze.select(*FIELDS)).count() == 0
    assert bronze.select(*FIELDS).exceptAll(back).count() == 0
    for r in messages.encode(bronze).limit(50).collect():
        value = json.loads(bytes(r.value).decode("utf-8"))
        assert list(value) == FIELDS


def _pages(spark, sf_dir):
    return tables.news_pages(spark, sf_dir).collect()


def _articles(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("articles"), list):
        return None
    return obj["articles"]


def test_flatten_and_records_match_python(spark, sf_dir):
    flat, recs, rejects = [], [], {}
    for p in _pages(spark, sf_dir):
        arts = _articles(p.body)
        if arts is None:
            rejects[(p.page_id, None)] = "bad_json" if _is_json(p.body) is False else "no_articles"
            continue
        for pos, a in enumerate(arts):
            a = a if isinstance(a, dict) else {}
            src = a.get("source")
            name = src.get("name") if isinstance(src, dict) else None
            flat.append((p.page_id, pos, _text(a.get("title")), _text(a.get("url")), _text(name)))
            title, url = _text(a.get("title")), _text(a.get("url"))
            if not title:
                rejects[(p.page_id, pos)] = "missing_title"
            elif not url:
                rejects[(p.page_id, pos)] = "missing_url"
            elif not (isinstance(src, dict) and "name" in src):
                rejects[(p.page_id, pos)] = "bad_source"
            else:
                recs.append((
                    p.page_id, pos, title, url, _text(name), p.category,
                    _text(a["description"]) if "description" in a else "",
                    _text(a["author"]) if "author" in a else "unknown",
                    _text(a["publishedAt"]) if "publishedAt" in a else "",
                ))
    got_flat = sorted((r.page_id, r.position, r.title, r.url, r.source_name) for r in ingest.flatten_pages(spark, sf_dir).collect())
    assert got_flat == sorted(flat)
    got_recs = sorted(
        (r.page_id, r.position, r.title, r.url, r.source, r.category, r.description, r.author, r.published_at)
        for r in ingest.publish_pages_to_topic(spark, sf_dir).collect()
    )
    assert got_recs == sorted(recs, key=lambda t: (t[0], t[1]))
    got_rej = {(r.page_id, r.position): r.reason for r in ingest.page_article_rejects(spark, sf_dir).collect()}
    assert got_rej == rejects


def _is_json(body):
    try:
        json.loads(body)
        return True
    except ValueError:
        return False


def test_scorable_guard_matches_python_strip(spark, sf_dir):
    got = {r.description: (r.scorable, r.model_text) for r in refinement.scorable_text_guard(spark, sf_dir).collect()}
    for d, (scorable, text) in got.items():
        ok = d is not None and len(d.strip(WHITE)) >= 5
        assert scorable == ok
        assert text == (d[:512] if ok else None)


def test_lexicon_gold_matches_python_scorer(spark, sf_dir):
    words = tables.sentiment_words(spark, sf_dir).collect()
    scorer = WordScorer([w.word for w in words if w.polarity == "positive"], [w.word for w in words if w.polarity == "negative"])
    gold = refinement.enrich_gold_with_lexicon(spark, sf_dir).collect()
    assert len(gold) == refinement.clean_bronze_to_silver(spark, sf_dir).count()
    for r in gold:
        d = r.description
        if d is None or len(d.strip(WHITE)) < 5:
            want = ("NEUTRAL", 0.5)
        else:
            want = scorer([d])[0]
        assert r.sentiment_label == want[0]
        assert r.sentiment_score == pytest.approx(want[1], rel=1e-6)
        assert 0.5 <= r.sentiment_score < 1


@pytest.mark.parametrize("cuts", [["2026-04-01"], ["2026-03-15", "2026-05-01", "2026-06-15"]])
def test_increments_equal_full_rebuild(spark, sf_dir, tmp_path, cuts):
    bronze, root = tables.bronze_news(spark, sf_dir), str(tmp_path)
    loaded, bounds = F.col("load_timestamp"), [F.to_timestamp(F.lit(c)) for c in cuts]
    update_silver(bronze.where(loaded < bounds[0]), root, "2026-07-01")
    for lo, hi in zip(bounds, [*bounds[1:], None]):
        update_silver(bronze.where(loaded >= lo if hi is None else (loaded >= lo) & (loaded < hi)), root, "2026-07-01")
    want = sorted(map(tuple, cleaning.clean(bronze, "2026-07-01").collect()), key=str)
    assert sorted(map(tuple, kept_articles(spark, f"{root}/silver").collect()), key=str) == want
    update_silver(bronze.where(loaded >= bounds[-1]), root, "2026-07-01")
    assert sorted(map(tuple, kept_articles(spark, f"{root}/silver").collect()), key=str) == want


def test_an_increment_writes_changed_articles_only(spark, sf_dir, tmp_path):
    bronze, root = tables.bronze_news(spark, sf_dir), str(tmp_path)
    update_silver(bronze, root)
    seen = bronze.where("article_id is not null").orderBy("article_id").limit(2)
    # One story seen again later, and a made-up earlier sighting of another whose title is too short to keep.
    again, earlier = seen.collect()
    rows = [again.asDict() | {"ingested_at": "2027"}, earlier.asDict() | {"ingested_at": "2020", "title": "Short"}]
    update_silver(spark.createDataFrame(rows, bronze.schema), root)
    written = spark.read.parquet(f"{root}/silver").where("change_number = 1").collect()
    assert [(r.article_id, r.kept) for r in written] == [(earlier.article_id, False)]
    assert kept_articles(spark, f"{root}/silver").where(F.col("article_id") == earlier.article_id).count() == 0

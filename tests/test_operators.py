"""Single-operator cases: scalars, pages, messages, selections, checks, scorers."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from headline_engine import schemas
from headline_engine.functions import keys, scores, text, times
from headline_engine.operators import quality, reports, sentiment
from headline_engine.sources import layers, messages, pages, warehouse
from tests.word_scorer import WordScorer


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "value",
    [
        "",
        "2024-01-02T03:04:05.123Z",
        "2024-01-02T03:04:05+00:00",
        "2024-02-30T00:00:00Z",
        None,
        "12024-01-02T03:04:05Z",
        "2024-01-02T03:04:05Z\n",
    ],
)
def test_parse_published_off_format_is_null(spark, value):
    assert one(spark, times.parse_published("x"), value) is None


def test_parse_published_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-02T03:04:05Z",)], "x string")
        micros = df.select(F.unix_micros(times.parse_published("x"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_parse_ingested_fraction(spark):
    got = one(spark, times.parse_ingested("x"), "2026-03-01T00:30:36.75")
    assert got == dt.datetime(2026, 3, 1, 0, 30, 36, 750000)


@pytest.mark.parametrize("value,count", [("", 1), ("a  b ", 4), (" ok ", 3), (None, -1), ("a\tb c", 1)])
def test_word_count(spark, value, count):
    assert one(spark, text.word_count("x"), value) == count


def test_article_key_fallback(spark):
    df = spark.createDataFrame([(None, "t", dt.datetime(2024, 1, 2, 3, 4, 5))], "url string, title string, ts timestamp")
    got = df.select(keys.article_key("url", "title", "ts")).first()[0]
    import hashlib

    assert got == hashlib.md5(b"t2024-01-02 03:04:05").hexdigest()
    df2 = spark.createDataFrame([(None, None, dt.datetime(2024, 1, 2))], "url string, title string, ts timestamp")
    assert df2.select(keys.article_key("url", "title", "ts")).first()[0] is None


def test_fixed_score(spark):
    assert one(spark, scores.fixed_score("x"), 0.98765, "x float") == Decimal("0.9877")
    assert one(spark, scores.fixed_score("x"), 0.5, "x float") == Decimal("0.5000")


def test_rounded_mean_is_exact(spark):
    rows = [(Decimal("0.5001"),)] * 10000 + [(Decimal("0.5000"),)] * 10001
    df = spark.createDataFrame(rows, "s decimal(6,4)")
    units, n = scores.rounded_mean("s", 4)
    got = df.agg(units.alias("u"), n.alias("n")).select(scores.rounded_mean_from_units(F.col("u"), F.col("n"), 4)).first()[0]
    assert got == Decimal("0.5000")


def test_trim_spaces_only(spark):
    assert one(spark, text.trim_spaces("x"), "  \ta b   ") == "\ta b "
    assert one(spark, text.tidy_name("x"), " ÉCOLE ") == "école"


def test_scorable_guard(spark):
    four = "\t abcd \n"
    assert one(spark, text.is_scorable("x"), four) is False
    assert one(spark, text.is_scorable("x"), "\x1cabcd\x1f") is False
    assert one(spark, text.is_scorable("x"), "abcde") is True
    assert one(spark, text.is_scorable("x"), None) is False
    long = "x" * 600
    assert one(spark, text.model_text("x"), long) == "x" * 512
    assert one(spark, text.model_text("x"), " abcde ") == " abcde "


def test_selection_semantics(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "category string")
    assert df.where(reports.selection("category", None)).count() == 3
    assert df.where(reports.selection("category", [])).count() == 0
    assert df.where(reports.selection("category", [None])).count() == 1
    assert df.where(reports.selection("category", ["a", None])).count() == 2


def test_quality_checks_ignore_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), ("X",), ("POSITIVE",)], "v string")
    assert quality.unique(df, "v").count() == 0
    bad = quality.accepted_values(df, "v", ["POSITIVE"]).collect()
    assert [(r.v, r.n_records) for r in bad] == [("X", 1)]
    assert quality.not_null(df, "v").count() == 2


# Page bodies below are made up for the test.
def _page(i, body):
    return (i, "technology", dt.datetime(2024, 1, 1, 0, 0, i), body)


def test_pages_flatten_and_records(spark):
    good = {
        "status": "ok",
        "articles": [
            {"title": "T1", "url": "u1", "source": {"id": None, "name": "S"}, "publishedAt": "p"},
            {"title": "T2", "url": "u2", "source": {"name": None}, "author": None, "description": None},
            {"title": "", "url": "u3", "source": {"name": "S"}},
            {"title": " ", "url": "u4", "source": {"name": "S"}},
            {"url": "u5", "source": {"name": "S"}},
            {"title": "T6", "url": "u6", "source": {}},
            {"title": "T7", "url": "u7", "source": None},
            {"title": "T8", "url": "u8"},
        ],
    }
    rows = [
        _page(1, json.dumps(good)),
        _page(2, "{}"),
        _page(3, json.dumps({"articles": []})),
        _page(4, '{"articles": [{"title": "x"'),
        _page(5, json.dumps({"status": "error"})),
    ]
    df = spark.createDataFrame(rows, schemas.PAGES)
    flat = pages.flatten_pages(df).collect()
    assert len(flat) == 8 and {r.page_id for r in flat} == {1}
    recs = {r.url: r for r in pages.to_records(df).collect()}
    assert set(recs) == {"u1", "u2", "u4"}
    assert recs["u1"].author == "unknown" and recs["u1"].description == "" and recs["u1"].published_at == "p"
    assert recs["u2"].author is None and recs["u2"].description is None and recs["u2"].source is None
    assert recs["u2"].published_at == ""
    assert recs["u1"].ingested_at == "2024-01-01T00:00:01.000000"
    rej = {(r.page_id, r.position): r.reason for r in pages.rejects(df).collect()}
    assert rej == {
        (1, 2): "missing_title",
        (1, 4): "missing_title",
        (1, 5): "bad_source",
        (1, 6): "bad_source",
        (1, 7): "bad_source",
        (2, None): "no_articles",
        (4, None): "bad_json",
        (5, None): "no_articles",
    }


def test_message_roundtrip_and_decoding(spark):
    # Records made up for the test, with padding, non-ASCII text and NULLs.
    recs = [("1", " T ", "", "u", "Sé", "health", None, "2024-01-01T00:00:00Z", "x")]
    bronze = spark.createDataFrame(recs, schemas.RECORD)
    encoded = messages.encode(bronze)
    back = messages.decode(encoded.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    row = back.first()
    assert tuple(row)[3:] == recs[0]
    value = json.loads(encoded.first().value.decode("utf-8"))
    assert set(value) == set(schemas.RECORD_FIELDS) and value["author"] is None

    raw = [
        (b"1", b'{"article_id": "1", "title": 5, "x": 1}'),
        (b"2", b'{bad'),
        (b"3", None),
        (None, b'{"article_id": "4"}'),
        (b"5", b'{"article_id": ""}'),
        (b"6", b"\xff\xfe"),
        (b"7", b'{"article_id": "7"} tail'),
        (b"8", b'{"article_id": "8"}{"article_id": "9"}'),
        (b"9", b"{'article_id': '9'}"),
    ]
    msgs = spark.createDataFrame(
        [(k, v, i, dt.datetime(2024, 1, 1)) for i, (k, v) in enumerate(raw)],
        "key binary, value binary, offset bigint, timestamp timestamp",
    ).withColumn("partition", F.lit(0))
    dec = {r.offset: r for r in messages.decode(msgs).collect()}
    assert dec[0].title == "5" and dec[0].article_id == "1"
    assert all(getattr(dec[1], c) is None for c in schemas.RECORD_FIELDS)
    assert all(dec[i].article_id is None for i in (6, 7, 8))
    reasons = {r.offset: r.reason for r in messages.quarantine(msgs).collect()}
    bad = dict.fromkeys((1, 5, 6, 7, 8), "bad_json")
    assert reasons == bad | {2: "null_value", 3: "key_mismatch", 4: "missing_id"}


def test_layer_empty_and_all_null(spark, tmp_path):
    path = str(tmp_path / "silver")
    empty = spark.createDataFrame([], schemas.SILVER)
    layers.write_layer(empty, path)
    back = layers.read_silver(spark, path)
    assert back.count() == 0 and back.schema == schemas.SILVER
    row = ("id", None, None, None, None, "health", None, None, None, None)
    layers.write_layer(spark.createDataFrame([row], schemas.SILVER), path)
    back = layers.read_silver(spark, path)
    assert back.schema == schemas.SILVER and back.count() == 1


def test_layer_overwrite_drops_old_categories(spark, tmp_path):
    path = str(tmp_path / "gold")
    base = ("id", "t", None, "u", "s", None, None, None, 1, None, "NEUTRAL", 0.5)
    old = [base[:5] + ("health",) + base[6:], base[:5] + ("science",) + base[6:]]
    layers.write_layer(spark.createDataFrame(old, schemas.GOLD), path)
    layers.write_layer(spark.createDataFrame([base[:5] + ("business",) + base[6:]], schemas.GOLD), path)
    assert [r.category for r in layers.read_gold(spark, path).collect()] == ["business"]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("0.5", "12"), ("n/a", "x")], "score string, total string")
    rows = reports.coerce_numeric(df, doubles=["score"], longs=["total"]).collect()
    assert [(r.score, r.total) for r in rows] == [(0.5, 12), (None, None)]


def test_object_store_conf():
    from headline_engine.session import object_store_conf

    # Made-up endpoint and credentials for the test.
    conf = object_store_conf("https://store.example", "AKIAEXAMPLE", "not-a-secret")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "https://store.example"


class Recorder:
    """Stands for a reader or writer and keeps the options it is given."""

    def __init__(self):
        self.given = {}

    def format(self, name):
        self.given["format"] = name
        return self

    def option(self, key, value):
        self.given[key] = value
        return self

    def jdbc(self, url, table, **more):
        self.given |= {"url": url, "table": table, **more}

    def load(self):
        return self


def test_topic_reader_gets_its_options():
    class Session:
        readStream = Recorder()

    given = messages.read_topic(Session, "broker.example:9092", options={"maxOffsetsPerTrigger": "1000"}).given
    assert given == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "raw_news",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
    }


def test_database_reads_are_split():
    class Session:
        read = Recorder()

    halves = ["word_count < 20", "word_count >= 20 OR word_count IS NULL"]
    store = warehouse.JdbcWarehouse("jdbc:postgresql://db.example/news", "analytics", split_reads={"articles": halves})
    store.read(Session, "articles")
    assert Session.read.given["predicates"] == halves
    assert Session.read.given["table"] == "analytics.articles"


def test_cli_lists_every_job():
    from headline_engine.cli import jobs

    names = set(jobs())
    assert {"build_daily_trends", "daily_refresh", "stream_topic_to_bronze", "clean_bronze_to_silver"} <= names
    assert not any(n.startswith("_") for n in names)


def test_replica_tables_are_replaced_whole(spark):
    source, target = warehouse.CatalogWarehouse("copy_source"), warehouse.CatalogWarehouse("copy_target")
    source.create(spark)
    target.create(spark)
    warehouse.write_table(spark.createDataFrame([("old", 1.5), ("older", 2.5)], "id string, n double"), target, "t")
    new = spark.createDataFrame([(1, None), (2, ""), (2, "")], "id bigint, name string")
    warehouse.write_table(new, source, "t")
    for _ in range(2):
        assert tuple(warehouse.replicate(spark, source, target, ["t"]).first()) == ("t", 3, 3)
        copied = target.read(spark, "t")
        assert copied.dtypes == new.dtypes
        assert sorted(map(tuple, copied.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_layer_keeps_empty_and_missing_categories_apart(spark, tmp_path):
    rows = [(name, None, None, None, None, category, None, None, None, None) for name, category in [("a", ""), ("b", None)]]
    layers.write_layer(spark.createDataFrame(rows, schemas.SILVER), str(tmp_path / "silver"))
    found = layers.read_silver(spark, str(tmp_path / "silver")).collect()
    assert {r.article_id: r.category for r in found} == {"a": "", "b": None}


def test_large_word_list_follows_the_scorer_rules(spark):
    # Made-up descriptions and a long generated word list.
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]
    rows = [
        ("1", f"{words[1]} {words[2]} {words[3]} bad good stuff"),
        ("2", f"{words[350]} {words[399]} {words[7]} {words[8]} {words[9]}"),
        ("3", "   "),
        ("4", None),
    ]
    df = spark.createDataFrame(rows, "article_id string, description string")
    positive, negative = words[:300] + ["good"], words[300:] + ["bad"]
    wide = {r.article_id: (r.sentiment_label, r.sentiment_score) for r in sentiment.lexicon_sentiment(df, positive, negative).collect()}
    scorer = WordScorer(positive, negative)
    assert wide["1"] == ("POSITIVE", pytest.approx(scorer([rows[0][1]])[0][1]))
    assert wide["1"][1] == pytest.approx(5 / 7)
    assert wide["2"][0] == "POSITIVE"
    assert wide["3"] == ("NEUTRAL", 0.5) and wide["4"] == ("NEUTRAL", 0.5)


@pytest.mark.parametrize(
    "tail, whole",
    [("", True), ("  \n", True), (" x", False), ("] x", False), ("],[1", False), (",{}", False), ("}", False), (" // note", False)],
)
def test_only_a_text_that_is_one_object_is_decoded(spark, tail, whole):
    text = '{"article_id": "a", "title": "t"}' + tail
    record = spark.createDataFrame([(b"a", text.encode(), 0, 1, None)], "key binary, value binary, partition int, offset long, timestamp timestamp")
    assert messages.decode(record).first()["article_id"] == ("a" if whole else None)
    assert [r["reason"] for r in messages.quarantine(record).collect()] == ([] if whole else ["bad_json"])
    body = '{"articles": [{"title": "t", "url": "u", "source": {"name": "s"}}]}' + tail
    page = spark.createDataFrame([(1, "c", None, body)], schemas.PAGES)
    assert pages.flatten_pages(page).count() == int(whole)
    assert [r["reason"] for r in pages.rejects(page).collect()] == ([] if whole else ["bad_json"])


def test_staging_checks_count_each_kind_of_failure(spark):
    rows = [("a", "t", None, "POSITIVE"), ("a", None, None, "positive"), ("b", None, None, "odd"), (None, "t", None, "odd"), (None, "t", None, None)]
    staged = spark.createDataFrame(rows, "article_id string, title string, published_at timestamp, sentiment_label string")
    report = [tuple(r) for r in quality.check_staging(staged).collect()]
    assert [(r[2], r[3]) for r in report] == [(2, "fail"), (1, "fail"), (2, "fail"), (5, "fail"), (2, "fail")]
    assert {(r[2], r[3]) for r in quality.check_staging(staged.limit(0)).collect()} == {(0, "pass")}

"""Jobs without an SQL statement of their result, checked against brute-force Python.

The input tables are small, so each check collects the rows it needs and
recomputes the answer directly.
"""

import collections
import datetime as dt
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headline_engine.plans import analysis, ingest, marts, refinement, streams, warehouse
from headline_engine.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def bronze_rows(spark, sf_dir):
    return tables.bronze_news(spark, sf_dir).collect()


@pytest.fixture(scope="module")
def gold_rows(spark, sf_dir):
    return tables.gold_news(spark, sf_dir).collect()


PUBLISHED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
INGESTED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def parse_pub(s):
    if s is None or not PUBLISHED.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def parse_ing(s):
    if s is None or not INGESTED.match(s):
        return None
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def test_story_components_match_union_find(spark, sf_dir, bronze_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in bronze_rows:
        if r.article_id is not None:
            find(("i", r.article_id))
        if r.article_id is not None and r.url is not None:
            a, b = find(("i", r.article_id)), find(("u", r.url))
            if a != b:
                parent[a] = b
    members = collections.defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    expected = {}
    for group in members.values():
        urls = sorted(n[1] for n in group if n[0] == "u")
        ids = [n[1] for n in group if n[0] == "i"]
        for i in ids:
            expected[i] = (urls[0] if urls else None, len(ids), len(urls))
    got = {r.article_id: (r.story_url, r.component_ids, r.component_urls) for r in analysis.story_identity_components(spark, sf_dir).collect()}
    assert got == expected


def test_story_components_settle_a_long_chain_quickly(spark, monkeypatch):
    from headline_engine.operators import components

    rounds = []
    jump = components._jump
    monkeypatch.setattr(components, "_jump", lambda df: rounds.append(1) or jump(df))
    # Made-up sightings: ids and URLs alternate along one chain of 256 links,
    # plus an id seen only without a URL and a URL seen only without an id.
    n = 256
    rows = [(f"id{i:04d}", f"u{i:04d}") for i in range(n)]
    rows += [(f"id{i + 1:04d}", f"u{i:04d}") for i in range(n)]
    rows += [("alone", None), (None, "orphan")]
    df = spark.createDataFrame(rows, "article_id string, url string")
    got = {r.article_id: (r.story_url, r.component_ids, r.component_urls) for r in components.story_components(df).collect()}
    expected = {f"id{i:04d}": ("u0000", n + 1, n) for i in range(n + 1)}
    expected["alone"] = (None, 1, 0)
    assert got == expected
    assert len(rounds) <= 2 * math.ceil(math.log2(n)) + 2


def test_category_sentiment_shift_matches_python(spark, sf_dir, gold_rows):
    days = collections.defaultdict(lambda: [0, 0, 0])
    for r in gold_rows:
        if r.title is None or r.published_at is None:
            continue
        acc = days[(r.category, r.published_at.date())]
        acc[0] += 1
        acc[1] += r.sentiment_label == "POSITIVE"
        acc[2] += r.sentiment_label == "NEGATIVE"
    expected = {}
    by_category = collections.defaultdict(list)
    for (cat, day), counts in days.items():
        by_category[cat].append((day, counts))
    for cat, series in by_category.items():
        prev = None
        for day, (n, pos, neg) in sorted(series):
            shares = (pos / n, neg / n)
            if prev is None:
                expected[(cat, day)] = (n, *shares, None, None, None)
            else:
                expected[(cat, day)] = (n, *shares, prev[0], shares[0] - prev[1][0], shares[1] - prev[1][1])
            prev = (day, shares)
    got = {
        (r.category, r.publish_date): (
            r.articles,
            r.positive_share,
            r.negative_share,
            r.previous_date,
            r.positive_share_change,
            r.negative_share_change,
        )
        for r in marts.category_sentiment_shift(spark, sf_dir).collect()
    }
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        have = got[key]
        assert have[0] == want[0] and have[3] == want[3]
        for a, b in zip(have[1:3] + have[4:], want[1:3] + want[4:]):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-12)


def test_outlet_tone_departure_matches_python(spark, sf_dir, gold_rows):
    staged = [r for r in gold_rows if r.title is not None and r.published_at is not None]
    peers = collections.defaultdict(lambda: [0, 0, 0])
    outlet_days = collections.defaultdict(lambda: [0, 0, 0])
    for r in staged:
        day = r.published_at.date()
        for acc in [peers[(r.category, day)]] + ([outlet_days[(r.source, r.category, day)]] if r.source is not None else []):
            acc[0] += 1
            acc[1] += r.sentiment_label == "POSITIVE"
            acc[2] += r.sentiment_label == "NEGATIVE"
    totals = collections.defaultdict(lambda: [0] * 7)
    for (source, category, day), (n, pos, neg) in outlet_days.items():
        t = totals[(source, category)]
        p = peers[(category, day)]
        for i, v in enumerate([1, n, pos, neg, p[0], p[1], p[2]]):
            t[i] += v
    expected = {}
    for key, (days, n, pos, neg, pn, ppos, pneg) in totals.items():
        expected[key] = (days, n, pn, pos / n, ppos / pn, neg / n, pneg / pn, pos / n - ppos / pn, neg / n - pneg / pn)
    got = {
        (r.source, r.category): (
            r.days,
            r.articles,
            r.peer_articles,
            r.positive_share,
            r.peer_positive_share,
            r.negative_share,
            r.peer_negative_share,
            r.positive_gap,
            r.negative_gap,
        )
        for r in marts.outlet_tone_departure(spark, sf_dir).collect()
    }
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key][:3] == want[:3]
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got[key][3:], want[3:]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from([None] + [f"i{k}" for k in range(12)]), st.sampled_from([None] + [f"u{k:02d}" for k in range(12)])),
        min_size=1,
        max_size=40,
    )
)
def test_story_components_random_graphs(spark, rows):
    from headline_engine.operators import components

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, u in rows:
        if i is not None:
            find(("i", i))
        if i is not None and u is not None:
            a, b = find(("i", i)), find(("u", u))
            if a != b:
                parent[a] = b
    members = collections.defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    expected = {}
    for group in members.values():
        urls = sorted(n[1] for n in group if n[0] == "u")
        ids = [n[1] for n in group if n[0] == "i"]
        for i in ids:
            expected[i] = (urls[0] if urls else None, len(ids), len(urls))
    df = spark.createDataFrame(rows, "article_id string, url string")
    got = {r.article_id: (r.story_url, r.component_ids, r.component_urls) for r in components.story_components(df).collect()}
    assert got == expected


def test_heavy_sources_bounds(spark, sf_dir, bronze_rows):
    names = [r.source.lower().strip(" ") for r in bronze_rows if r.source is not None]
    counts = collections.Counter(names)
    n = len(names)
    got = {r.source_clean: r.share_est for r in analysis.approx_heavy_sources(spark, sf_dir).collect()}
    for name, c in counts.items():
        if c / n >= 0.05:
            assert name in got
        if c / n < 0.04:
            assert name not in got
    for name, share in got.items():
        assert abs(share - counts[name] / n) <= 0.005


def test_distinct_story_estimates_within_five_percent(spark, sf_dir, bronze_rows):
    exact = collections.defaultdict(set)
    for r in bronze_rows:
        if r.url is not None and r.category is not None and r.ingested_at is not None:
            exact[(r.category, dt.date.fromisoformat(r.ingested_at[:10]))].add(r.url)
    got = {(r.category, r.ingest_date): r.stories_est for r in analysis.approx_daily_distinct_stories(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, urls in exact.items():
        assert abs(got[k] - len(urls)) <= 0.05 * len(urls)


def test_distinct_sources_within_five_percent(spark, sf_dir, gold_rows):
    exact = collections.defaultdict(set)
    for r in gold_rows:
        if r.source is not None and r.published_at is not None:
            exact[r.published_at.date()].add(r.source)
    got = {r.publish_date: r.sources_est for r in analysis.approx_distinct_sources_daily(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_word_count_quantiles_rank_bounds(spark, sf_dir, gold_rows):
    groups = collections.defaultdict(list)
    for r in gold_rows:
        if r.word_count >= 0:
            groups[r.category].append(r.word_count)
    got = {r.category: r for r in analysis.approx_word_count_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_ingest_latency_brute_force(spark, sf_dir, bronze_rows):
    stories = collections.defaultdict(list)
    for r in bronze_rows:
        if r.url is not None:
            stories[r.url].append(r)
    groups = collections.defaultdict(list)
    for url, rows in stories.items():
        pubs = [p for p in (parse_pub(r.published_at) for r in rows) if p is not None]
        seen = [(s, r.category is None, r.category or "") for r in rows if (s := parse_ing(r.ingested_at)) is not None]
        if not pubs or not seen:
            continue
        first = min(seen)
        category = None if first[1] else first[2]
        lag = (first[0] - min(pubs)).total_seconds()
        groups[(category, min(pubs).date())].append(lag)
    got = {(r.category, r.publish_date): r for r in analysis.ingest_latency(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for k, lags in groups.items():
        r = got[k]
        assert r.stories == len(lags)
        assert r.avg_lag_s == pytest.approx(sum(lags) / len(lags), abs=1e-6)
        assert r.max_lag_s == math.floor(max(lags))
        assert r.late_stories == sum(lag > 6 * 3600 for lag in lags)


def test_late_sightings_brute_force(spark, sf_dir, bronze_rows):
    expected = collections.Counter()
    for r in bronze_rows:
        p, i = parse_pub(r.published_at), parse_ing(r.ingested_at)
        if p is None or i is None:
            continue
        lag = math.floor((i - p).total_seconds())
        if lag > 86400 or lag < 0:
            expected[(r.article_id, lag, "late" if lag > 86400 else "early")] += 1
    got = collections.Counter((r.article_id, r.lag_s, r.kind) for r in analysis.late_sightings(spark, sf_dir).collect())
    assert got == expected


def test_author_activity_brute_force(spark, sf_dir, gold_rows):
    acc = collections.defaultdict(lambda: [0, set(), []])
    for r in gold_rows:
        if r.author is None or r.author == "unknown":
            continue
        names = {n.strip(" ") for n in r.author.split(", ")} - {""}
        for n in names:
            acc[n][0] += 1
            if r.source is not None:
                acc[n][1].add(r.source)
            if r.published_at is not None:
                acc[n][2].append(r.published_at)
    got = {r.author_name: r for r in analysis.author_activity(spark, sf_dir).collect()}
    assert set(got) == set(acc)
    for n, (count, sources, pubs) in acc.items():
        assert got[n].articles == count and got[n].sources == len(sources)
        assert got[n].first_published == (min(pubs) if pubs else None)


def test_headline_persistence_brute_force(spark, sf_dir):
    flat = ingest.flatten_pages(spark, sf_dir).collect()
    acc = collections.defaultdict(dict)
    for r in flat:
        if r.url:
            acc[(r.category, r.url)][r.page_id] = r.fetched_at
    got = {(r.category, r.url): r for r in ingest.headline_persistence(spark, sf_dir).collect()}
    assert set(got) == set(acc)
    for k, pages in acc.items():
        first, last = min(pages.values()), max(pages.values())
        assert got[k].pages == len(pages)
        assert got[k].span_minutes == math.floor((last - first).total_seconds() / 60)


def test_stream_jobs_equal_batch_jobs(spark, sf_dir):
    silver = sorted(map(tuple, refinement.clean_bronze_to_silver(spark, sf_dir).collect()), key=str)
    assert sorted(map(tuple, streams.stream_silver_upsert(spark, sf_dir).collect()), key=str) == silver
    assert sorted(map(tuple, analysis.upsert_silver_increment(spark, sf_dir).collect()), key=str) == silver
    gold = sorted(map(tuple, refinement.enrich_gold_with_lexicon(spark, sf_dir).collect()), key=str)
    assert sorted(map(tuple, streams.stream_gold_enrich(spark, sf_dir).collect()), key=str) == gold
    recs = sorted(map(tuple, ingest.publish_pages_to_topic(spark, sf_dir).collect()), key=str)
    assert sorted(map(tuple, streams.stream_pages_to_topic(spark, sf_dir).collect()), key=str) == recs


def test_stream_to_bronze_and_counts(spark, sf_dir):
    decoded = ingest.decode_messages(spark, sf_dir).collect()
    fields = ["article_id", "title", "description", "url", "source", "category", "author", "published_at", "ingested_at"]
    expected = collections.Counter(
        tuple(None if (f == "category" and r.category == "") else getattr(r, f) for f in fields) for r in decoded
    )
    bronze = streams.stream_topic_to_bronze(spark, sf_dir).collect()
    assert collections.Counter(tuple(getattr(r, f) for f in fields) for r in bronze) == expected
    assert all(r.load_timestamp is not None for r in bronze)

    counts = collections.defaultdict(lambda: [0, 0])
    for r in decoded:
        counts[r.category][0] += 1
        counts[r.category][1] += int(bool(r.article_id))
    got = {r.category: [r.records, r.with_id] for r in streams.stream_category_counts(spark, sf_dir).collect()}
    assert got == dict(counts)


def test_stream_dedup_and_hourly(spark, sf_dir):
    decoded = ingest.decode_messages(spark, sf_dir).collect()
    msgs = {(r.partition, r.offset): r for r in spark.read.parquet(f"{sf_dir}/news_messages.parquet").collect()}
    best = {}
    for r in decoded:
        if not r.article_id:
            continue
        k = (msgs[(r.partition, r.offset)].timestamp, r.partition, r.offset)
        if r.article_id not in best or k < best[r.article_id][0]:
            best[r.article_id] = (k, r)
    got = {r.article_id: (r.partition, r.offset) for r in streams.stream_dedup_messages(spark, sf_dir).collect()}
    assert got == {a: (v[1].partition, v[1].offset) for a, v in best.items()}

    hours = collections.defaultdict(lambda: [0, set()])
    for r in decoded:
        p = parse_pub(r.published_at)
        if p is None:
            continue
        key = (r.category, p.replace(minute=0, second=0))
        hours[key][0] += 1
        if r.article_id is not None:
            hours[key][1].add(r.article_id)
    got = {(r.category, r.window_start): (r.records, r.distinct_ids) for r in streams.stream_hourly_volume(spark, sf_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in hours.items()}


def test_mart_invariants_hold(spark, sf_dir):
    checks = {r.check_name: (r.violations, r.ok) for r in marts.mart_consistency_checks(spark, sf_dir).collect()}
    assert checks == {k: (0, True) for k in ("labels_add_up", "dim_grain", "fact_rows", "source_grain_rows")}


def test_layer_counts_laws(spark, sf_dir):
    rows = refinement.layer_counts(spark, sf_dir).collect()
    per = collections.defaultdict(dict)
    for r in rows:
        per[r.layer][r.category] = r.row_count
    assert per["silver"] == per["gold"]
    assert sum(per["bronze"].values()) == tables.bronze_news(spark, sf_dir).count()


def test_warehouse_jobs(spark, sf_dir):
    daily = warehouse.load_gold_to_warehouse(spark, sf_dir).collect()
    assert sum(r.article_count for r in daily) == tables.gold_news(spark, sf_dir).count()
    first = sorted(map(tuple, warehouse.materialize_marts(spark, sf_dir).collect()))
    second = sorted(map(tuple, warehouse.materialize_marts(spark, sf_dir).collect()))
    assert first == second
    for r in warehouse.replicate_warehouse_tables(spark, sf_dir).collect():
        assert r.source_rows == r.target_rows


def test_daily_refresh_counts(spark, sf_dir):
    got = {r.table_name: r.row_count for r in warehouse.daily_refresh(spark, sf_dir).collect()}
    assert got["silver"] == refinement.clean_bronze_to_silver(spark, sf_dir).count()
    assert got["gold"] == got["silver"]
    assert got["dq_report"] == 5
    again = {r.table_name: r.row_count for r in warehouse.daily_refresh(spark, sf_dir).collect()}
    assert again == got


def _dedup_key(r):
    order = ["ingested_at", "category", "title", "description", "url", "source", "author", "published_at", "load_timestamp"]
    return tuple((getattr(r, c) is None, getattr(r, c) if getattr(r, c) is not None else "") for c in order)


def _passes(r):
    return r.title is not None and len(r.title) >= 11 and r.url is not None


def test_rejects_and_lost_articles_brute_force(spark, sf_dir, bronze_rows):
    by_id = collections.defaultdict(list)
    for r in bronze_rows:
        by_id[r.article_id].append(r)
    expected_reasons = collections.Counter()
    expected_lost = {}
    for aid, rows in by_id.items():
        rows = sorted(rows, key=_dedup_key)
        survivor = rows[0]
        expected_reasons["duplicate"] += len(rows) - 1
        if not _passes(survivor):
            expected_reasons["short_title" if not (survivor.title is not None and len(survivor.title) >= 11) else "missing_url"] += 1
            passing = [r for r in rows if _passes(r)]
            if passing:
                expected_lost[aid] = (survivor.title, passing[0].title, len(passing))
    got = collections.Counter(r.reason for r in refinement.clean_rejects(spark, sf_dir).collect())
    assert got == expected_reasons
    lost = {r.article_id: (r.survivor_title, r.passing_title, r.passing_rows) for r in refinement.dedup_lost_articles(spark, sf_dir).collect()}
    assert lost == expected_lost


def test_lexicon_agreement_brute_force(spark, sf_dir, gold_rows):
    from tests.word_scorer import WordScorer

    words = tables.sentiment_words(spark, sf_dir).collect()
    scorer = WordScorer([w.word for w in words if w.polarity == "positive"], [w.word for w in words if w.polarity == "negative"])
    expected = collections.Counter()
    for r in gold_rows:
        d = r.description
        stripped = None if d is None else d.strip()
        if d is None or len(stripped) < 5:
            label = "NEUTRAL"
        else:
            label = scorer([d])[0][0]
        expected[(r.category, r.sentiment_label, label)] += 1
    got = {(r.category, r.gold_label, r.lexicon_label): r.row_count for r in refinement.lexicon_model_agreement(spark, sf_dir).collect()}
    assert got == dict(expected)


def test_description_length_profile_rank_bounds(spark, sf_dir, gold_rows):
    groups = collections.defaultdict(list)
    missing = collections.Counter()
    for r in gold_rows:
        if r.published_at is None:
            continue
        key = (r.source, r.published_at.date())
        if r.description is None:
            missing[key] += 1
            groups.setdefault(key, [])
        else:
            groups[key].append(len(r.description))
    got = {(r.source, r.publish_date): r for r in analysis.description_length_profile(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for key, lengths in groups.items():
        row = got[key]
        assert row.articles == len(lengths) + missing[key] and row.missing == missing[key]
        lengths.sort()
        n = len(lengths)
        for q, v in ((0.5, row.p50_chars), (0.9, row.p90_chars)):
            if n == 0:
                assert v is None
                continue
            lo, hi = sum(x < v for x in lengths), sum(x <= v for x in lengths)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_outlet_volume_anomalies_brute_force(spark, sf_dir, bronze_rows):
    counts = collections.Counter()
    for r in bronze_rows:
        if r.source is None or r.ingested_at is None:
            continue
        try:
            day = dt.date.fromisoformat(r.ingested_at[:10])
        except ValueError:
            continue
        counts[(r.source.lower().strip(" "), day)] += 1
    outlets = collections.defaultdict(list)
    for (src, day), n in counts.items():
        outlets[src].append(day)
    expected = {}
    for src, seen in outlets.items():
        first, last = min(seen), max(seen)
        series = [(first + dt.timedelta(d)) for d in range((last - first).days + 1)]
        for i, day in enumerate(series):
            if i < 7:
                continue
            prev = [counts.get((src, series[j]), 0) for j in range(i - 7, i)]
            n = counts.get((src, day), 0)
            if n < min(prev):
                expected[(src, day)] = (n, "low")
            elif n > max(prev):
                expected[(src, day)] = (n, "high")
    got = {(r.source_clean, r.day): (r.sightings, r.kind) for r in analysis.outlet_volume_anomalies(spark, sf_dir).collect()}
    assert got == expected


def test_label_changes_brute_force(spark, sf_dir, bronze_rows):
    from tests.word_scorer import WordScorer

    words = tables.sentiment_words(spark, sf_dir).collect()
    scorer = WordScorer([w.word for w in words if w.polarity == "positive"], [w.word for w in words if w.polarity == "negative"])
    white = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

    def label(d):
        if d is None or len(d.strip(white)) < 5:
            return "NEUTRAL"
        return scorer([d])[0][0]

    stories = collections.defaultdict(list)
    for r in bronze_rows:
        if r.url is not None:
            stories[r.url].append((r.ingested_at, label(r.description)))
    expected = {}
    for url, seen in stories.items():
        labels = sorted({lab for _, lab in seen})
        if len(labels) < 2:
            continue
        first = min(seen, key=lambda t: (t[0] is None, t[0] or "", t[1]))
        last = max(seen, key=lambda t: (t[0] is not None, t[0] or "", t[1]))
        expected[url] = (labels, len(seen), first[1], last[1])
    got = {r.url: (list(r.labels), r.sightings, r.first_label, r.last_label) for r in analysis.label_changes(spark, sf_dir).collect()}
    assert got == expected


def test_trained_scorer_beats_the_commoner_label(spark, data_root):
    rows = refinement.train_sentiment_scorer(spark, f"{data_root}/sf0.1").collect()
    common = collections.Counter(r.sentiment_label for r in rows).most_common(1)[0][1]
    right = sum(r.sentiment_label == r.predicted_label for r in rows)
    assert right >= common + 0.05 * len(rows)
    assert all(0.5 <= r.predicted_score <= 1 for r in rows)

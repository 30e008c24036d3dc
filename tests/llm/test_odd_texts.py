"""Broken pages, and languages that few or long texts teach."""

import random

import pytest
from pyspark.sql import functions as F

from headline_engine.llm import languages, toxicity
from headline_engine.llm.page_text import main_text

STORY = "<p>The river rose, and two bridges were shut. More rain is due.</p>"


@pytest.mark.parametrize("page, text", [
    # The first quote has no partner, or one that opens another value.
    ('<p title="x>River rose.</p>', "River rose."),
    ('<p title="x>River rose, fast.</p><p class="a">Two bridges, shut.</p>', "River rose, fast.\nTwo bridges, shut."),
    ("<p title='a > b' class=c>River, here.</p>", "River, here."),
    ('<p data-more="<b>x</b>">River, here.</p>', "River, here."),
    ('<p><a href="?q=">Read, on</a> <b>now', "Read, on now"),
    ("a < b, c", "a < b, c"),
])
def test_quotes_in_tags_leave_no_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", [
    "<a ", "<div>", "<div><b>", "<b><p>x</p>", "</x>", '<a b=">" ', "<a b='x> <a c=\"y> ", '<p class=" ', "<!-- ", "< </ <3 ", "<script",
])
def test_long_broken_pages_are_read_in_one_pass(part):
    # With time that grows with the square of the length, these would take hours.
    assert "river" in main_text(STORY + part * 200_000)


def test_a_rare_language_and_late_passages_are_learnt(spark):
    def text(letters, seed, size=60):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(size))

    # Made-up languages that differ in their letters; the rare one has five texts, whose first half is figures.
    rows = [(n, text("abcdefg", n), "common") for n in range(600)]
    rows += [(n, text("0123456789", n, 2000) + text("mnopqrs", n, 2000), "rare") for n in range(600, 605)]
    rows += [(None, text("abcdefg", 1), "common"), (700, None, "common"), (701, "12 !", "rare"), (702, "abc", None)]
    seen = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = languages.train(seen, texts=100, most=200)
    assert network.languages == ["common", "rare"]
    unseen = spark.createDataFrame([(1, text("abcdefg", 9001)), (2, text("mnopqrs", 9002))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in languages.identify(unseen, network).collect()} == {1: "common", 2: "rare"}
    assert languages.train(seen.where(F.col("lang").isNull())) is None and languages.train(seen.limit(0)) is None


def test_one_labelled_text_gives_no_broken_probabilities(spark):
    one = spark.createDataFrame([(1, "a river rose", 1, 0)], "doc_id long, text string, toxic int, quality int")
    chain = toxicity.train(one, one.drop("text"), ["quality", "toxic"])
    found = toxicity.score_toxicity(one, chain).first()
    assert 0 <= found.toxic <= 1 and 0 <= found.quality <= 1

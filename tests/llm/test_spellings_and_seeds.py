"""One surrogate for a value in every spelling, and distrust from blocked hosts without pages; all values are made up."""

import re

import pytest

from headline_engine.llm.surrogates import replace_personal_data
from headline_engine.llm.url_filters import judge_urls


@pytest.mark.parametrize(
    "spellings",
    [
        ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        ["+1 415-555-0123", "+1 (415) 555 0123", "+14155550123"],
        ["+49 30 1234567", "+49-30-1234567", "+49301234567"],
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
        ["Mrs Ivanova", "Mrs IVANOVA"],
        ["Госпожа Иванова", "Госпожа ИВАНОВА"],
    ],
)
def test_every_spelling_has_one_surrogate(spark, spellings):
    rows = [(n, f"It reads {s} here.") for n, s in enumerate(spellings)]
    done = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    found = {re.sub(r"[^\w+]", "", r["text"]).casefold() for r in done}
    assert len(found) == 1 and all(r["replaced"] == 1 for r in done)
    assert not found & {re.sub(r"[^\w+]", "", text).casefold() for _, text in rows}


def test_long_numbers_that_are_no_cards_stay(spark):
    text = "ISBN 9780306406157, order 1234567890123456, time 1700000000000"
    assert replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()["text"] == text


def test_a_link_to_a_blocked_host_without_pages_brings_distrust(spark):
    rows = [(1, "https://shop.test/a", '<a href="https://spam.net/x">x</a>'), (2, "https://clean.test/a", '<a href="https://fine.test/">x</a>')]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow"}

"""Placeholder, URL, integer, DOI and date rules on small hand-built values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bibflow.functions.dates import conversion_date, updated_at, updated_on
from bibflow.functions.doi import doi_parts
from bibflow.functions.text import is_placeholder, parse_int64, scrub, strip_url
from bibflow.functions.venues import venue_type


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_placeholders(spark):
    values = [None, "", "  ", "None", "null", " NULL ", "\t", "\x1c", " none ", "None ", "12345", "-", "NONE",
              " null ", "nul", "nulll"]
    got = _one(spark, values, is_placeholder)
    assert got == [True, True, True, True, True, True, True, True, False, False, False, False, True,
                   True, False, False]


def test_scrub_keeps_values_untrimmed(spark):
    assert _one(spark, [" XII ", "None", " None"], scrub) == [" XII ", None, " None"]


def test_scrub_is_idempotent(spark):
    values = [None, "", " x ", "null", " none ", "None"]
    once = _one(spark, values, scrub)
    assert _one(spark, once, scrub) == once


@pytest.mark.parametrize("scheme", ["http://", "https://", "HtTpS://"])
def test_urls_are_reduced_to_the_text_after_the_last_slash(spark, scheme):
    rests = {"a.example": "", "a.example/": "", "a.example/b/c": "c", "a.example/b/c/": "", "a.example/c?d=e/f": "f", "a.example/c?d#e": "c?d#e", "x": ""}
    assert _one(spark, [scheme + rest for rest in rests], strip_url) == list(rests.values())


def test_other_values_than_urls_stay(spark):
    values = [None, "", " ", "W5", "https://", "ftp://a.example/W5", "a.example/W5", " http://a.example/W5", "http:/W5"]
    assert _one(spark, values, strip_url) == values


def test_parse_int64(spark):
    values = ["123456789", "PMCID123", "1_000", "0", "", " 12", "-5", "99999999999999999999", "+3", None]
    assert _one(spark, values, parse_int64) == [123456789, None, None, 0, None, None, -5, None, None, None]


def test_doi_classes(spark):
    rows = [(0, {"doi": "https://doi.org/10.4321/shelf.77"}), (1, {"doi": "10.9876/w-1"}),
            (2, {"doi": "11.4321/wrong-prefix"}), (3, {"doi": "https://library.test/10.4321/shelf"}),
            (4, {"doi": "None"}), (5, None), (6, {"doi": " 10.1000/x"}), (7, {"doi": "HTTPS://DX.DOI.ORG/10.5555/AbC"}),
            (8, {"doi": "10.1000/a b"}), (9, {"doi": "10.123/x"})]
    df = spark.createDataFrame(rows, "i int, ids struct<doi: string>")
    doi, cls = doi_parts(F.col("ids"))
    got = [(r[0], r[1]) for r in df.orderBy("i").select(doi, cls).collect()]
    assert got == [("10.4321/shelf.77", "valid"), ("10.9876/w-1", "valid"), (None, "invalid"),
                   (None, "invalid"), (None, "absent"), (None, "absent"), (None, "invalid"),
                   ("10.5555/AbC", "valid"), (None, "invalid"), (None, "invalid")]


def test_conversion_dates(spark):
    values = ["2024-03-15", "2024-03-15T00:00:00", "2024-03-15T00:00:00.000", "2019", "2024-02-30",
              "2024-03-15T10:00:00", "0000-01-01", None]
    got = _one(spark, values, conversion_date)
    d = dt.date(2024, 3, 15)
    assert got == [d, d, d, None, None, None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("2025-01-02T01:00:00.00", dt.date(2025, 1, 2)),
    ("2025-01-02T23:30:00-05:00", dt.date(2025, 1, 2)),
    ("2025-01-02T23:30Z", dt.date(2025, 1, 2)),
    ("2025-01-02", dt.date(2025, 1, 2)),
    ("2025", None), ("2025-02-30", None), ("not-a-date", None), ("2025-13-01", None),
    ("2025-01-02 10:00:00", None), ("2025-01-02T10:00:00.1234567", None), (None, None),
])
def test_updated_on(spark, text, expected):
    assert _one(spark, [text], updated_on) == [expected]


def test_updated_at_ignores_zone(spark):
    got = _one(spark, ["2024-03-18T21:58:43.155597+02:00", "2024-03-21", "bad"], updated_at)
    assert got == [dt.datetime(2024, 3, 18, 21, 58, 43, 155597), dt.datetime(2024, 3, 21), None]


def test_venue_types(spark):
    values = ["journal", "repository", "conference", "ebook platform", "book series", "metadata", "Journal", "", None]
    assert _one(spark, values, venue_type) == [
        "journal", "repository", "conference", "ebook_platform", "book_series", "other", "other", "other", "other"]

from __future__ import annotations

from streamkit.llm.url_filters import filter_urls

# Made-up list changes and captures; days stand for times.
CHANGES = [("bad.example", "spam", "add", 10), ("bad.example", "spam", "remove", 20), ("bad.example", "spam", "add", 30),
           ("ok.example/ads/", "ads", "add", 5), ("example", "all", "add", 90), ("bad.example", "spam", "add", 10),
           (None, "x", "add", 1), ("late.example", "x", "add", None)]
CAPTURES = [("http://bad.example/x", 9, None), ("http://bad.example/x", 10, None), ("https://u@www.BAD.example:80/?q", 19, "ads"),
            ("http://bad.example", 20, "odd"), ("http://bad.example", 31, "odd"), ("http://notbad.example/", 15, None),
            ("http://ok.example/ads/1.html", 6, None), ("http://ok.example/adsense", 6, None), ("http://ok.example/ads/1", 95, None),
            ("http://ok.example/", 95, None), (None, 95, None), ("http://bad.example/x", None, None), ("http://bad.example/x", 10, None)]
WANT = [None, "bad.example", "bad.example", None, "bad.example", None, "ok.example/ads/", None, "ok.example/ads/", "example",
        None, None, "bad.example"]


def test_entries_active_at_fetch_time(spark):
    captures = spark.createDataFrame(CAPTURES, "url string, fetched_at int, category string")
    changes = spark.createDataFrame(CHANGES, "entry string, category string, action string, at int")
    rows = filter_urls(captures, changes).collect()
    assert sorted((str(r["url"]), str(r["fetched_at"]), str(r["entry"]), r["blocked"]) for r in rows) == sorted(
        (str(u), str(t), str(e), e is not None) for (u, t, _), e in zip(CAPTURES, WANT))
    assert not any(r["blocked"] for r in filter_urls(captures, changes.limit(0)).collect())
    assert filter_urls(captures.limit(0), changes).collect() == []


def test_listings_end_by_category_and_whatever_the_case(spark):
    # Made-up list changes.
    log = [("two.example", "spam", "add", 1), ("two.example", "adult", "add", 2), ("two.example", "spam", "remove", 3),
           ("Case.example", "spam", "add", 1), ("case.example", "spam", "remove", 3)]
    changes = spark.createDataFrame(log, "entry string, category string, action string, at int")
    captures = spark.createDataFrame([("http://two.example/", 4), ("http://case.example/", 2), ("http://case.example/", 4)], "url string, fetched_at int")
    got = {(r["url"], r["fetched_at"]): r["category"] for r in filter_urls(captures, changes).collect()}
    assert got == {("http://two.example/", 4): "adult", ("http://case.example/", 2): "spam", ("http://case.example/", 4): None}

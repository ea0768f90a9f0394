"""Column functions on hand-written values, including odd spellings.

All paths, handles, notices and URLs here are made up for the tests.
"""

from pyspark.sql import functions as F

from reposcope.functions.keys import (
    license_id, mirror_key, names_owner, notice_text, owner_key, path_key, url_host,
)
from reposcope.functions.urls import canonical_url


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_path_key(spark):
    got = _apply(spark, path_key, ["./Docs\\A.md ", "docs/a.md", "Café/x", "café/X", None])
    assert got == ["docs/a.md", "docs/a.md", "café/x", "café/x", None]


def test_mirror_and_owner_keys(spark):
    assert _apply(spark, mirror_key, ["M1.Example.", "m1.example"]) == ["m1.example", "m1.example"]
    assert _apply(spark, owner_key, ["  ANN ", "ｂｏｂ", None]) == ["ann", "bob", None]


def test_license_and_notice(spark):
    assert _apply(spark, license_id, [" cc-by-4.0 ", "none", "", None, "MIT"]) == \
        ["CC-BY-4.0", None, None, None, "MIT"]
    notices = ["  Credit me.  ", "Credit me.\nCredit me.", "   ", "A，B", None]
    assert _apply(spark, notice_text, notices) == ["Credit me.", "Credit me.", None, "A,B", None]


def test_hosts_and_canonical_urls(spark):
    urls = ["https://WWW.Blog.Example./a/b/?utm_source=x&b=2&a=1#frag",
            "http://blog.example:8080/a/b?ref=feed",
            "https://blog.example/a/%E6%BB%B5",
            "https://blog.example/a/滵",
            "https://blog.example",
            "https://blog.example/"]
    assert _apply(spark, url_host, urls[:2]) == ["blog.example", "blog.example"]
    got = _apply(spark, canonical_url, urls)
    assert got == ["https://blog.example/a/b?a=1&b=2", "https://blog.example/a/b",
                   "https://blog.example/a/%E6%BB%B5", "https://blog.example/a/%E6%BB%B5",
                   "https://blog.example/", "https://blog.example/"]


def test_names_owner_as_whole_token(spark):
    rows = [("via ann/notes", "ann"), ("via anna/notes", "ann"), ("@ann-b", "ann"),
            ("credit: ann.", "ann"), ("转自 ann", "ann"), (None, "ann"), ("x a.b y", "a.b"),
            ("x axb y", "a.b")]
    df = spark.createDataFrame(rows, "t string, o string")
    got = [r[0] for r in df.select(names_owner(F.col("t"), F.col("o"))).collect()]
    assert got == [True, False, False, True, True, None, True, False]

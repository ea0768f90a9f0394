"""Durations do not depend on the session's time zone, and every URL keeps its host."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reposcope.functions.keys import url_host
from reposcope.functions.times import hour_of, micros_between, seconds_between
from reposcope.functions.urls import canonical_url


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_skipped_hour_counts_like_any_other(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York skips from 02:00 to 03:00 on this day.
        row = (spark.sql("select timestamp_ntz'2024-03-10 01:45:00.25' a, timestamp_ntz'2024-03-10 02:30:59.5' b")
               .select(micros_between("a", "b"), seconds_between("a", "b"), hour_of("b"), seconds_between("b", "a")).first())
        assert tuple(row) == (2_759_250_000, 2759, dt.datetime(2024, 3, 10, 2), -2759)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_malformed_hosts_are_kept(spark):
    urls = ["https://www.A%zz.test:8080/x", "http://%E4%BD%A0.test./", "https://u@www.b.test/%zz"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(url_host(F.col("u")), canonical_url(F.col("u"))).collect()
    assert [row[0] for row in rows] == ["a%zz.test", "你.test", "b.test"]
    assert all(row[1] is not None for row in rows)


def test_hosts_can_be_kept_as_written(spark):
    frame = spark.createDataFrame([("https://WWW.ex%61mple.test./p",)], "u string")
    assert tuple(frame.select(url_host(F.col("u")), url_host(F.col("u"), decoded=False)).first()) == ("example.test", "ex%61mple.test")

"""The alert stream, stopped and restarted over late sightings, equals a batch count."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reposcope.plans.catalog import build_clean_repositories
from reposcope.plans.reposts import build_repost_credit_audit
from reposcope.sources.tables import REPOSITORIES, REPOST_SIGHTINGS
from reposcope.streaming.alerts import run_alert_stream, stored_alerts
from tests.rows import T0, at

SCHEMA = pa.schema([("sighting_id", pa.int64()), ("seen_at", pa.timestamp("us")), ("url", pa.string()),
                    ("repo_id", pa.int64()), ("content_sha256", pa.string()), ("excerpt", pa.string()),
                    ("credit", pa.string()), ("lang", pa.string())])

# Made-up sightings: uncredited, credited, unknown owner, unmatched, and a
# late one for an hour already counted.
SIGHTINGS = [
    (1, at(1.1), "https://a.example/1", 1, None, "e", None, None),
    (2, at(1.2), "https://B.example./2", 1, None, "e", "via ann/x", None),
    (3, at(1.3), "https://b.example/3", 1, None, "e", "", None),
    (4, at(2.5), "https://a.example/4", 2, None, "e", None, None),
    (5, at(3.0), "https://a.example/5", None, None, "e", None, None),
    (6, at(5.0), "https://c.example/6", 1, None, "e", "credit: bob", None),
    (7, at(1.9), "https://c.example/7", 1, None, "e", None, None),
    (8, at(1.5), "https://a.example/8", 1, None, "e", None, None),
]


def _land(folder, rows, start):
    os.makedirs(folder, exist_ok=True)
    for i, row in enumerate(rows):
        table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row))], schema=SCHEMA)
        pq.write_table(table, os.path.join(folder, f"part-{start + i:04d}.parquet"))


def test_restart_with_late_sightings(spark, tmp_path):
    repos = spark.createDataFrame([(1, "ann", "x", T0, None, None), (2, None, "y", T0, None, None)],
                                  REPOSITORIES)
    clean = build_clean_repositories(repos)
    source, work = str(tmp_path / "in"), str(tmp_path)
    _land(source, SIGHTINGS[:5], 0)
    run_alert_stream(spark, source, clean, f"{work}/t", f"{work}/c", 2).awaitTermination()
    _land(source, SIGHTINGS[5:], 5)
    run_alert_stream(spark, source, clean, f"{work}/t", f"{work}/c", 2).awaitTermination()
    got = sorted(tuple(r) for r in stored_alerts(spark, f"{work}/t").collect())
    audit = build_repost_credit_audit(spark.createDataFrame(SIGHTINGS, REPOST_SIGHTINGS), clean)
    want = sorted(tuple(r) for r in audit.filter(F.col("status") == "uncredited")
                  .groupBy("repo_id", F.date_trunc("hour", "seen_at").cast("timestamp_ntz"))
                  .agg(F.count(F.lit(1)), F.countDistinct("host")).collect())
    assert got == want
    assert got[0][2:] == (4, 3)

"""Bucketed neighbours equal a plain lead/lag over the whole group."""

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reposcope.operators.neighbours import with_neighbours
from tests.rows import at


def test_matches_plain_window(spark):
    rng = random.Random(5)
    # One hot group spread over many hours, small groups, and ties in time.
    rows = [("hot", at(rng.uniform(0, 500)), i, rng.choice([0, 1])) for i in range(3000)]
    rows += [(f"g{i}", at(rng.uniform(0, 5)), i, 1) for i in range(200)]
    rows += [("tie", at(1), 1, 0), ("tie", at(1), 2, 1)]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id long, v int")
    got = with_neighbours(df, ["g"], ["t", "id"], F.date_trunc("hour", "t"), ["v", "id"])
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("*", F.lead("v").over(w).alias("next_v"), F.lead("id").over(w).alias("next_id"),
                     F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"),
                     F.lead("id").over(w).isNotNull().alias("has_next"),
                     F.lag("id").over(w).isNotNull().alias("has_prev"))
    cols = ["g", "t", "id", "v", "next_v", "next_id", "prev_v", "prev_id", "has_next", "has_prev"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))

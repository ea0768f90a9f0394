"""Previous and next row within a group, without one task per group.

A window partitioned by group puts a group's rows in one task, which
serialises a group holding a large share of all rows.  Here rows are also
split by a time bucket: lead and lag run within (group, bucket), so a hot
group spreads over as many tasks as it has buckets; the first and last row
of every bucket (combined map-side) then give, through a window over one
row per bucket, the neighbours across bucket edges.  The result equals a
plain lead/lag over the group ordered by the same fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_neighbours(df: DataFrame, group: list[str], order: list[str], bucket: Column,
                    carry: list[str]) -> DataFrame:
    """Adds ``next_<c>`` and ``prev_<c>`` for every column ``c`` in ``carry``.

    ``order`` must make rows unique within a group and ``bucket`` must not
    decrease along ``order`` (for example the hour of the first ordering
    field).  A neighbour that does not exist gives nulls; ``has_next`` and
    ``has_prev`` tell those apart from null values.
    """
    fields = order + [c for c in carry if c not in order]
    payload = F.struct(*[F.col(c) for c in fields])
    rows = df.withColumn("_bucket", bucket).withColumn("_row", payload)
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    rows = (rows.withColumn("_next", F.lead("_row").over(inside))
            .withColumn("_prev", F.lag("_row").over(inside)))
    edges = rows.groupBy(*group, "_bucket").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    edges = edges.select(*group, "_bucket",
                         F.lead("_first").over(across).alias("_next_bucket"),
                         F.lag("_last").over(across).alias("_prev_bucket"))
    joined = rows.join(edges, group + ["_bucket"])
    nxt = F.coalesce("_next", "_next_bucket")
    prv = F.coalesce("_prev", "_prev_bucket")
    return joined.select(
        *df.columns,
        *[nxt[c].alias(f"next_{c}") for c in carry],
        *[prv[c].alias(f"prev_{c}") for c in carry],
        nxt.isNotNull().alias("has_next"), prv.isNotNull().alias("has_prev"))

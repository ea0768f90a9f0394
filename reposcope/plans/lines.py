"""Lines of text files through their changes: how many each change added and removed, and who brought each in."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reposcope.functions.times import hour_of
from reposcope.operators.changes import CHANGE_KEY, EVENT_PAYLOAD
from reposcope.operators.events import FILE_KEY, ORDER_FIELDS, file_events, last_events
from reposcope.operators.neighbours import with_neighbours
from reposcope.plans.inputs import changes
from reposcope.plans.texts import build_verified_texts
from reposcope.session import fresh_dir
from reposcope.sources import read_table, write_table

# Python workers rebuild this module's UDFs from their pickled code, so they
# run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def versions_before(ch: DataFrame) -> DataFrame:
    """The version each change started from: change key, before_id and before_sha256.

    That is what was live just before the change at the path a rename moves
    away from, or else at the change's own path; both are null when nothing was live.
    """
    events = with_neighbours(file_events(ch), FILE_KEY, ORDER_FIELDS, hour_of("order_at"),
                             ["sets", "content_sha256", "version_id"])
    # A rename has two events; the one that takes the file off its old path knows what was there.
    started = events.filter((F.col("change") != "R") | (F.col("sets") == 0))
    live = F.col("prev_sets") == 1
    return started.select(*CHANGE_KEY, F.when(live, F.col("prev_version_id")).alias("before_id"),
                          F.when(live, F.col("prev_content_sha256")).alias("before_sha256"))


# ---------------------------------------------------------------- line changes

def changed_lines(old: list[str], new: list[str]) -> tuple[int, int]:
    """(added, removed) lines of the smallest difference between two lists of lines.

    Equal ends are cut off; the rest is compared by a longest common subsequence
    whose table row is a single number with one bit per old line.
    """
    start, ends = 0, (len(old), len(new))
    while start < min(ends) and old[start] == new[start]:
        start += 1
    end = 0
    while end < min(ends) - start and old[-1 - end] == new[-1 - end]:
        end += 1
    old, new = old[start:len(old) - end], new[start:len(new) - end]
    places: dict[str, list[int]] = {}
    for place, line in enumerate(old):
        places.setdefault(line, []).append(place)
    frequent: dict[str, int] = {}

    def mask(line: str) -> int:
        if line in frequent:
            return frequent[line]
        bits = bytearray(len(old) // 8 + 1)
        for place in places[line]:
            bits[place >> 3] |= 1 << (place & 7)
        found = int.from_bytes(bits, "little")
        if len(places[line]) > 64:  # so few lines are kept that their masks stay small together
            frequent[line] = found
        return found

    full = (1 << len(old)) - 1
    row = full  # a zero bit is a step of the longest common subsequence
    for line in new:
        if line in places:
            hits = row & mask(line)
            row = ((row + hits) | (row - hits)) & full
    common = len(old) - row.bit_count()
    return len(new) - common, len(old) - common


def text_lines(text: str) -> list[str]:
    """Lines ended by LF; a final LF starts no further line."""
    lines = text.split("\n")
    return lines[:-1] if not lines[-1] else lines


@F.pandas_udf(T.StructType().add("lines_added", T.LongType()).add("lines_removed", T.LongType()))
def line_difference(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    """Lines added and removed between two texts."""
    return pd.DataFrame([changed_lines(text_lines(a), text_lines(b)) for a, b in zip(old, new)],
                        columns=["lines_added", "lines_removed"])


def build_text_line_changes(ch: DataFrame, verified: DataFrame) -> DataFrame:
    """Lines added and removed by every change whose old and new text are known.

    Many changes repeat one step between two contents (copies, restored
    files), so each distinct pair of contents is compared once.  An absent
    file counts as an empty text, written here as the content ''.
    """
    before = versions_before(ch)
    steps = ch.select(*CHANGE_KEY, "content_sha256").join(before, CHANGE_KEY, "left").select(
        *CHANGE_KEY,
        F.when(F.col("before_id").isNull(), F.lit("")).otherwise(F.col("before_sha256")).alias("old"),
        F.when(F.col("change") == "D", F.lit("")).otherwise(F.col("content_sha256")).alias("new"))
    steps = write_table(steps.filter(F.col("old").isNotNull() & F.col("new").isNotNull()),
                        fresh_dir(ch.sparkSession, "content_steps"))
    texts = verified.select("content_sha256", "text_body").unionByName(
        ch.sparkSession.range(1).select(F.lit("").alias("content_sha256"), F.lit("").alias("text_body")))
    side = lambda name: texts.select(F.col("content_sha256").alias(name), F.col("text_body").alias(f"{name}_text"))
    compared = (steps.select("old", "new").distinct().join(side("old"), "old").join(side("new"), "new")
                .select("old", "new", line_difference("old_text", "new_text").alias("lines")))
    return steps.join(compared, ["old", "new"]).select(*CHANGE_KEY, "lines.*")


def text_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each change added to and removed from its text file."""
    ch = write_table(changes(spark, root, EVENT_PAYLOAD), fresh_dir(spark, "change_log"))
    return build_text_line_changes(ch, build_verified_texts(read_table(spark, root, "file_texts")))


# ---------------------------------------------------------------- authorship

def filled_lines(text: Column) -> Column:
    """Lines of a text without trailing white space; empty ones are left out."""
    return F.filter(F.transform(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, r"(?U)\s+$", "")),
                    lambda line: line != "")


def version_chains(before: DataFrame, live: DataFrame) -> DataFrame:
    """(version_id, file_id) for every version that a live file came from; file_id is the live version.

    A version leads to at most one later one, so the versions form chains.
    Each round doubles how far every version sees along its chain, so the
    number of rounds grows with the logarithm of the longest chain, and
    only pairs of ids move.
    """
    spark = before.sparkSession
    ahead = before.filter(F.col("before_id").isNotNull()).select(
        F.col("before_id").alias("version_id"), F.col("version_id").alias("ahead"))
    ahead = write_table(ahead, fresh_dir(spark, "version_chains"))
    while True:
        further = ahead.select(F.col("version_id").alias("ahead"), F.col("ahead").alias("further"))
        stepped = write_table(ahead.join(further, "ahead", "left").select(
            "version_id", F.coalesce("further", "ahead").alias("ahead"), F.col("further").isNotNull().alias("moved")),
            fresh_dir(spark, "version_chains"))
        ahead = stepped.select("version_id", "ahead")
        if stepped.filter("moved").isEmpty():
            break
    ends = live.select(F.col("version_id").alias("file_id"))
    return (ahead.withColumnRenamed("ahead", "file_id").join(ends, "file_id", "left_semi")
            .select("version_id", "file_id").unionByName(ends.select(F.col("file_id").alias("version_id"), "file_id")))


def build_line_authorship(ch: DataFrame, verified: DataFrame) -> DataFrame:
    """Who brought in each distinct line of every live file with a verified text.

    A version brings in the lines that the verified version before it lacks.
    Going back from the live file, a line's origin is therefore the last version that brought it in.
    Lines that no later version brought in came with the file's first verified version, so only
    lines that changes added are looked up one by one.  Each distinct pair of neighbouring contents
    is compared once, and the lines of files that never changed travel only as whole texts.
    """
    spark = ch.sparkSession
    live = last_events(file_events(ch)).filter("sets = 1").select(
        "repo_id", F.col("file_path").alias("path"), "content_sha256", "version_id")
    lines = write_table(verified.select("content_sha256", filled_lines(F.col("text_body")).alias("lines")),
                        fresh_dir(spark, "text_lines"))
    before = versions_before(ch).join(ch.select(*CHANGE_KEY, "version_id"), CHANGE_KEY)
    chains = version_chains(before, live)
    known = lines.select("content_sha256")
    versions = (ch.select("version_id", "content_sha256", "committed_at", "first_observed_at", "commit_id", "author")
                .join(known, "content_sha256", "left_semi").join(chains, "version_id")
                .withColumn("order_at", F.coalesce("committed_at", F.lit("0001-01-01").cast("timestamp_ntz"))))
    order = ["order_at", "first_observed_at", "version_id"]
    steps = write_table(
        with_neighbours(versions, ["file_id"], order, hour_of("order_at"), ["content_sha256"]).select(
            "file_id", F.struct(*order, "commit_id", "author", "committed_at").alias("origin"),
            F.col("content_sha256").alias("new"), F.col("prev_content_sha256").alias("old"))
        .filter("old IS NULL OR new <> old"), fresh_dir(spark, "version_steps"))
    later = steps.filter("old IS NOT NULL")
    brought = (later.select("old", "new").distinct()
               .join(lines.select(F.col("content_sha256").alias("new"), F.col("lines").alias("new_lines")), "new")
               .join(lines.select(F.col("content_sha256").alias("old"), F.col("lines").alias("old_lines")), "old")
               .select("old", "new", F.array_except("new_lines", "old_lines").alias("added")))
    added = (later.join(brought, ["old", "new"]).select("file_id", "origin", F.explode("added").alias("line"))
             .groupBy("file_id", "line").agg(F.max("origin").alias("last")))
    files = (live.withColumnRenamed("version_id", "file_id")
             .join(steps.filter("old IS NULL").select("file_id", "origin"), "file_id")
             .join(later.select("file_id", F.lit(True).alias("changed")).distinct(), "file_id", "left"))
    counted = (lines.repartition("content_sha256").select("content_sha256", F.explode("lines").alias("line"))
               .groupBy("content_sha256", "line").agg(F.count(F.lit(1)).alias("n_lines")))
    kept = counted.join(files.filter("changed IS NULL"), "content_sha256")
    edited = (counted.join(files.filter("changed"), "content_sha256").join(added, ["file_id", "line"], "left")
              .withColumn("origin", F.coalesce("last", "origin")))
    columns = ["repo_id", "path", "line", "n_lines", "origin.commit_id", "origin.author", "origin.committed_at"]
    return kept.select(*columns).unionByName(edited.select(*columns))


def line_authorship(spark: SparkSession, root: str) -> DataFrame:
    """Commit and author that brought in every line of the live text files, across renames."""
    ch = write_table(changes(spark, root, [*EVENT_PAYLOAD, "author"]), fresh_dir(spark, "change_log"))
    return build_line_authorship(ch, build_verified_texts(read_table(spark, root, "file_texts")))

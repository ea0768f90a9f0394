"""Text queries checked against straightforward Python over the same rows."""

import hashlib
import itertools
import random
import re
import unicodedata

import pytest

from pyspark.sql import functions as F
from reposcope.plans.similarity import rare_shingles


def _canonical(t: str) -> str:
    t = re.sub("\r\n?", "\n", t)
    t = "\n".join(re.sub(r"[^\S\n]+$", "", line) for line in t.split("\n"))
    return re.sub(r"\n+$", "", t) + "\n"


def _stats(t: str):
    lines = t.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    trimmed = [line.strip() for line in lines]
    seen, repeated = set(), 0
    for line in trimmed:
        if line and line in seen:
            repeated += 1
        seen.add(line)
    return (len(lines), sum(1 for x in trimmed if not x), len(t.split()), repeated, len(t))


def _words(n, rng):
    vocab = [f"w{i}" for i in range(400)]
    return [rng.choice(vocab) for _ in range(n)]


def test_shingles_are_counted_without_passing_through_the_driver(spark, capsys):
    # Made-up sets, small enough that Spark would broadcast them.
    rows = [(i, [f"s{i}", f"s{i + 1}", "common"]) for i in range(20)]
    found = rare_shingles(spark.createDataFrame(rows, "text_id long, shingles array<string>"), 0.8)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r.text_id for r in found.collect()} == set(range(1, 19)), "the prefix of the first and last text is a shingle of its own"

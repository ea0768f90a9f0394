"""Spelling groups equal those found by comparing all pairs of words."""

import random

import numpy as np
import pytest

from reposcope.llm import spelling
from tests.llm.odd_documents import documents, no_documents


def distance_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if distance_one(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_equals_all_pairs(spark):
    draw, counts = random.Random(4), {}
    for _ in range(60):
        word = "".join(draw.choice("abcé") for _ in range(draw.randint(6, 9)))
        for step in range(draw.randint(1, 6)):  # chains of edits, each rarer than the one before
            if len(word) >= 6:
                counts[word] = max(5, 700 // 5 ** step + draw.randint(0, 2))
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "é", "b" + word[at]]) + word[at + 1:]
    counts |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "ababab": 9, "bababa": 9, "abababa": 45}
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)] + [("rareword", "x")] * 4 + [("tiny", "x")] * 9 + [(None, "x")]
    found = spelling.spelling_groups(spark.createDataFrame(rows, "word string, key string"))
    assert {tuple(row) for row in found.collect()} == expected(counts)


def test_pivots_are_disjoint_and_in_the_prefix():
    draw = np.random.default_rng(2)
    frequencies = draw.integers(1, 1000, spelling.BUCKETS)
    for _ in range(500):
        word = "".join(draw.choice(list("abcdefgh"), draw.integers(4, 15)))
        prefix, left, right = spelling.prefix_and_pivots(word, frequencies, int(frequencies.sum()))
        assert right - left >= 2 and {left, right} <= {place for _, _, place in prefix}


def test_words_of_texts(spark):
    texts = spark.createDataFrame([(1, "Ünder the ÀB-bridge,x9y"), (2, None), (3, ""), (4, "123 中")], "doc_id long, text string")
    assert [row.word for row in spelling.text_words(texts).collect()] == ["Ünder", "the", "Àb", "bridge", "x", "y"]


def test_odd_documents(spark):
    found = spelling.spelling_groups(spelling.text_words(documents(spark)))
    assert found.count() == found.select("word").distinct().count() > 0
    assert spelling.spelling_groups(spelling.text_words(no_documents(spark))).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_groups(spelling.text_words(documents(spark)), min_length=3)

"""Excerpt search on built texts, against a brute-force substring test."""

import random
import re
import unicodedata

from reposcope.plans.similarity import MIN_CORE_CHARS, anchors
from tests.rows import at


def _norm(t):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t)).strip()


def _core(e):
    m = re.match(r"^[^ ]* (.*) [^ ]*$", _norm(e))
    return m.group(1) if m else ""


def _anchors(spark, texts, best):
    found = anchors(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text", best).collect()
    return [{r.anchor for r in found if r.id == i} for i in range(len(texts))]


def test_texts_of_the_same_common_words_are_no_candidates(spark):
    # Made-up texts of two very common words: they share all pairs of neighbours, but not the excerpt's passage.
    core = "common words common common words words common words common common common words"
    other = "common common words words common common words words common common words words common"
    (needed,), (source, rest) = _anchors(spark, [core], True), _anchors(spark, [f"a {core} b", other], False)
    assert needed <= source
    assert needed - rest


def test_every_cut_of_a_text_shares_its_anchors(spark):
    # Made-up words of many lengths; a core may begin and end within a word.
    rng = random.Random(5)
    lengths = [1, 2, 2, 3, 5, 7, 9, 14, 17, 30]
    texts = [" ".join("".join(rng.choice("abå中") for _ in range(rng.choice(lengths))) for _ in range(40)) for _ in range(300)]
    cores = []
    for text in texts:
        start = rng.randrange(len(text) - 100)
        core = text[start:start + rng.choice([20, 21, 23, 26, 30, 60, 100])].strip()
        cores.append(core if len(core) >= MIN_CORE_CHARS else text[:60].strip())
    for needed, held in zip(_anchors(spark, cores, True), _anchors(spark, texts, False)):
        assert needed and needed <= held

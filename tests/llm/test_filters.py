"""Language, quality and benchmark filters on stored and on odd documents."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reposcope.llm import decontamination, language, quality, tables
from tests.llm.odd_documents import documents, no_documents, prose


def stored(spark, name):
    return tables.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), name)


def test_language_of_held_out_documents(spark):
    docs = stored(spark, "documents")
    rows = language.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)


def test_language_of_odd_documents(spark):
    docs = documents(spark)
    found = {row.doc_id: row for row in language.predict_languages(docs).collect()}
    assert [found[k].lang_pred for k in (4, 5, 6, 11)] == ["und"] * 4 and found[11].rejected
    assert (found[9].lang_pred, found[10].lang_pred, found[1].lang_pred) == ("de", "de", "en")
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert language.in_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 0
    assert language.predict_languages(no_documents(spark)).count() == 0


def test_repeated_texts_do_not_swell_the_training_sample(spark):
    copies = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "the same text").alias("text"))
    own = spark.range(4000).select(F.concat(F.lit("text number "), F.col("id")).alias("text"))
    sample = language.training_sample(copies.unionByName(own).withColumn("lang", F.lit("en")), 500)
    assert 350 < sample.count() < 650 and sample.where("text = 'the same text'").count() <= 1


def repetition(text):
    """The repetition measures by their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(covered))


def test_repetition_measures(spark):
    texts = [row.text for row in stored(spark, "documents").select("text").limit(300).collect()]
    texts += ["", "a", "\n\n a\na\n a\x0b", "x y " * 20, "é# b c <|>", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8"]
    for text in texts:
        assert quality.repetition(text, np.frombuffer(text.encode(), dtype=np.uint8)) == repetition(text), text[:80]


def test_kneser_ney_probabilities_sum_to_one():
    text = prose(7, 2000)
    grams, counts = np.unique(quality.ngrams(text), return_counts=True)
    model = quality.fit_kneser_ney(grams, counts)
    for context in {*(grams[::97] // quality.SYMBOLS).tolist(), 5}:
        following = context * quality.SYMBOLS + np.arange(quality.SYMBOLS)
        assert abs(np.exp(quality.log_probabilities(model, following)).sum() - 1) < 1e-6


def test_no_two_characters_share_an_ngram():
    letters = [chr(code) for code in (*range(0x20, 0x7F), *range(0xA1, 0x180), *range(0x391, 0x450), *range(0x4E00, 0x4F00))]
    assert len({quality.ngrams(letter)[-1] for letter in letters}) == len(letters)


def test_shuffled_letters_raise_perplexity_in_every_script(spark):
    draw = random.Random(3)
    text = " ".join(draw.choices("\u043f\u0440\u0438\u0432\u0435\u0442 \u0441\u043b\u043e\u0432\u043e \u0433\u043e\u0440\u043e\u0434".split(), k=300))
    shuffled = " ".join("".join(draw.sample(word, len(word))) for word in text.split())
    docs = spark.createDataFrame([(k, text, "ru") for k in range(30)] + [(50, shuffled, "ru")], "doc_id long, text string, lang string")
    found = {row.doc_id: row.m.log_perplexity for row in quality.judged(docs, "doc_id").select("row.doc_id", "m").collect()}
    assert found[50] > found[1] + 0.5


def test_quality_keeps_prose_and_drops_noise(spark):
    docs, labels = stored(spark, "documents"), stored(spark, "labels")
    judged = quality.judged(docs).select("row.doc_id", "kept", "base_failed").join(labels, "doc_id")
    counts = {(row.quality, row.kept): row["count"] for row in judged.where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert counts[1, True] >= 0.97 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.8 * (counts[0, False] + counts.get((0, True), 0))


def test_quality_of_odd_documents(spark):
    docs = documents(spark)
    found = {row.doc_id: row for row in quality.judged(docs).select("row.doc_id", "base_failed", "kept").collect()}
    assert all(found[k].base_failed and not found[k].kept for k in (4, 5, 6, 7, 8, 11))
    kept = quality.of_good_quality(docs)
    assert kept.columns == docs.columns and 100 in {row.doc_id for row in kept.select("doc_id").collect()}
    assert quality.judged(no_documents(spark)).count() == 0


def test_texts_without_letters_are_not_kept(spark):
    numbers = " ".join(str(k * k) for k in range(60))
    docs = documents(spark).select("doc_id", "text", "lang").union(
        spark.createDataFrame([(50, numbers, "en"), (51, numbers + " 7", "none")], "doc_id long, text string, lang string"))
    found = {row.doc_id: row for row in quality.judged(docs).select("row.doc_id", "base_failed", "kept").collect()}
    assert all(not found[k].base_failed and not found[k].kept for k in (50, 51)) and found[100].kept


def test_leaks_agree_with_a_text_search(spark):
    docs, items = stored(spark, "documents"), stored(spark, "benchmark")
    expected = {(row.doc_id, row.item_id) for row in docs.crossJoin(items.withColumnRenamed("text", "item"))
                .where(F.col("text").contains(F.col("item"))).select("doc_id", "item_id").collect()}
    found = decontamination.leaked_documents(docs, items).collect()
    assert len(expected) > 10 and {(row.doc_id, row.item_id) for row in found} == expected


def test_leaks_in_odd_documents(spark):
    item = prose(50, 40)
    words = item.split(" ")
    docs = spark.createDataFrame(
        [(1, f"{prose(51, 90)} {item.upper()}, {prose(52, 90)}", 0), (2, item, 0), (2, item, 0), (None, f"({item})", 0),
         (3, " ".join(words[:20] + ["other"] + words[21:]), 0), (4, " ".join(words[:20]), 0), (5, None, 0), (6, "", 0),
         (7, prose(53, 5000), 0)], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(9, item, "x"), (10, item, "x"), (11, None, "x"), (12, "too short", "x")],
                                  "item_id long, text string, text_key string")
    found = {(row.doc_id, row.item_id) for row in decontamination.leaked_documents(docs, items).collect()}
    assert found == {(doc_id, item_id) for doc_id in (1, 2, None, 3) for item_id in (9, 10)}
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {4, 5, 6, 7}
    assert decontamination.without_leaks(docs, items.limit(0)).count() == docs.count()
    assert decontamination.without_leaks(no_documents(spark), items).count() == 0


def most_similar(text, item):
    """The best weighted Jaccard similarity of the item with any window of its length."""
    def shingles(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    own, words = shingles(item.split(" ")), text.split(" ")
    windows = (shingles(words[k:k + len(item.split(" "))]) for k in range(max(1, len(words) - len(item.split(" ")) + 1)))
    return max(sum((own & window).values()) / sum((own | window).values()) for window in windows)


def test_edited_passages_are_found_up_to_the_similarity(spark):
    draw, texts, items = random.Random(8), [], []
    for k in range(400):
        item = prose(1000 + k, draw.choice([12, 25, 39, 39, 39, 60])).split(" ")
        edited = list(item)
        for _ in range(draw.choice([1, 1, 1, 2, 3])):
            place = draw.randrange(len(edited))
            edited[place:place + draw.randint(0, 2)] = [f"new{draw.randrange(99)}" for _ in range(draw.randint(0, 2))]
        around = [prose(3000 + 2 * k + j, draw.choice([1, 30])) for j in range(2)]
        items.append((k, " ".join(item)))
        texts.append((k, " ".join([around[0], *edited, around[1]]) if k % 5 else " ".join(edited)))
    expected = {k: s for (k, text), (_, item) in zip(texts, items) if (s := most_similar(text, item)) >= 0.75}
    found = decontamination.leaked_documents(spark.createDataFrame(texts, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert 100 < len(expected) < 350 and all(row.doc_id == row.item_id for row in found)
    assert {row.doc_id: round(row.similarity, 9) for row in found} == {k: round(s, 9) for k, s in expected.items()}

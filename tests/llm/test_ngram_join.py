"""The Jaccard join agrees with a comparison of all pairs."""

import os
import re

from reposcope.llm import ngram_join, tables
from tests.llm.odd_documents import documents, no_documents


def shingles(text):
    lowered = (text or "").translate({code: code + 32 for code in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """(doc_id, set size, smallest reachable doc_id) by comparing every two texts that share a shingle."""
    sets = [shingles(text) for _, text in rows]
    parent, holders = list(range(len(rows))), {}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for k, own in enumerate(sets):
        for other in {o for shingle in own for o in holders.get(shingle, [])}:
            common = len(own & sets[other])
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                parent[root(k)] = root(other)
        for shingle in own:
            holders.setdefault(shingle, []).append(k)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(k)] = min(doc_id, least.get(root(k), doc_id))
    return sorted(((doc_id, len(sets[k]), least.get(root(k))) for k, (doc_id, _) in enumerate(rows)), key=str)


def found(docs):
    return sorted((tuple(row) for row in ngram_join.similar_documents(docs).collect()), key=str)


def test_odd_documents_agree_with_all_pairs(spark):
    docs = documents(spark)
    assert found(docs) == all_pairs([(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()])


def test_stored_documents_agree_with_all_pairs(spark):
    docs = tables.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    assert found(docs) == all_pairs([(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()])


def test_large_group_of_chained_copies(spark):
    # Each text differs from the next in one word, so far ones are linked only through others.
    words = [f"word{k}" for k in range(60)]
    texts = []
    for step in range(60):
        texts.append(" ".join(words))
        words[step] = f"new{step}"
    rows = list(enumerate(texts)) + [(1000 + k, f"{texts[0]} {' '.join(f'own{k}x{j}' for j in range(30))}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == all_pairs(rows)


def test_one_per_group_keeps_columns_and_first_copy(spark):
    docs = documents(spark)
    kept = ngram_join.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.select("doc_id").collect()]
    assert {1, 4, 5, 6, 7, 9, 11, None} <= set(ids) and not {2, 3, 8} & set(ids) and ids.count(10) == 2


def test_no_documents(spark):
    assert found(no_documents(spark)) == []

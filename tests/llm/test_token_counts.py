"""Token counts equal the length of what the sentencepiece library returns."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from reposcope.llm import token_counts
from tests.llm.odd_documents import document_rows, documents, no_documents


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=token_counts.default_model())


def test_equals_library_on_random_texts(processor):
    counter = token_counts.Counter(processor.serialized_model_proto(), token_counts.read_merges(processor))
    parts = ["a", "Be", "é", " ", "  ", "\n", "\t", "the", "ther", "12", "'", "...", "\xa0", "中", "▁", "\0", "<s>", "<0x41>",
             "\U0001f600", "aaaa", " " * 40, "=="]
    draw = random.Random(1)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(5000)]
    texts += ["ab" * 255, "ab" * 257, "x" * 20_000, " " * 20_000 + "word", "中文" * 3000,
              "".join(draw.choice("abcdefgh=") for _ in range(20_000))]
    assert counter.count(texts) == [len(ids) for ids in processor.encode(texts)]


def test_parts_and_forgetting_change_nothing(processor, monkeypatch):
    monkeypatch.setattr(token_counts, "PART", 50)
    monkeypatch.setattr(token_counts, "MOST", 20)
    counter = token_counts.Counter(processor.serialized_model_proto(), token_counts.read_merges(processor))
    texts = [text or "" for _, text, *_ in document_rows()[:8]]
    assert counter.count(texts) == [len(ids) for ids in processor.encode(texts)]


def test_every_document_is_counted(spark, processor):
    found = token_counts.count_tokens(documents(spark), token_counts.default_model(), limit=100)
    expected = []
    for doc_id, text, *_ in document_rows():
        n = len(processor.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), n, n > 100))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(no_documents(spark), token_counts.default_model()).count() == 0

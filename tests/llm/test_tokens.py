"""Token ids, packed windows and token files hold exactly what the tokenizer gives."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reposcope.llm import packing, token_files, tokens
from tests.llm.odd_documents import document_rows, documents, no_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")


def test_word_by_word_equals_whole_text(tokenizer):
    codes, draw = tokens.WordCodes(tokenizer.to_str()), random.Random(5)
    parts = ["a", "Be", "é", " ", "  ", "\n", "\t", "\r\n", "12", "'s", "'", "!", "...", "\xa0", "中", "\x1c", "\x85", " x"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        assert tokens.encode(codes, text) + packing.END == ids_of(tokenizer, text).tobytes(), repr(text)


def test_windows_hold_every_id_once(spark, tokenizer):
    rows = packing.pack(documents(spark)).collect()
    windows, texts = {}, {}
    for row in rows:
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
        texts.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, bytes(row.ids)))
    for pieces in windows.values():
        size = 0
        for offset, length in sorted(pieces):
            assert offset == size
            size += length
        assert size == 1024 or size < 1024 and size & (size - 1) == 0
    expected = {}
    for doc_id, text, *_ in document_rows():
        ids = ids_of(tokenizer, text)
        expected.setdefault((doc_id, len(ids)), []).append(ids.tobytes())
    for key, copies in expected.items():
        assert b"".join(ids for _, ids in sorted(texts[key])) == b"".join(
            copies[0][start:start + len(part)] for start, part in
            ((4 * s, p) for s, p in sorted(texts[key]))) and sum(len(p) for _, p in texts[key]) == sum(map(len, copies))
    assert texts.keys() == expected.keys()


def test_best_level_adds_least_to_the_sum_of_squares():
    draw = np.random.default_rng(3)
    for _ in range(200):
        packer = packing.Packer(16, 0)
        packer.counts[1:16] = draw.integers(0, 4, 15)
        size = int(draw.integers(1, 16))

        def cost(level):
            after = packer.counts.copy()
            if level:
                after[level] -= 1
            after[level + size] += 1
            return int((after[1:16] ** 2).sum())

        levels = [0, *(h for h in range(1, 17 - size) if packer.counts[h])]
        assert cost(packer.best_level(size)) == min(map(cost, levels))


def test_token_files_round_trip(spark, tokenizer):
    stored = token_files.write_tokens(documents(spark), segment=5000)
    rows = sorted(token_files.read_tokens(stored).collect(), key=lambda row: row.start)
    expected = sorted(document_rows(), key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    assert [row.doc_id for row in rows] == [row[0] for row in expected]
    start = 0
    for row, (_, text, *_) in zip(rows, expected):
        ids = ids_of(tokenizer, text)
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_blocks_round_trip_with_outliers():
    draw = np.random.default_rng(1)
    for size in (0, 1, 5, 2048, 2049, 10_000):
        ids = draw.integers(0, 300, size).astype(np.uint32)
        ids[draw.random(size) < 0.02] = 2 ** 32 - 1
        data = token_files.encode_segment(ids)
        assert (token_files.decode_range(data) == ids).all()
        assert (token_files.decode_range(data, size // 3, size // 2) == ids[size // 3:size // 2]).all()


def test_no_documents(spark):
    assert packing.pack(no_documents(spark)).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(no_documents(spark))).count() == 0

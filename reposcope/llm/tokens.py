"""Token ids of whole texts from a stored tokenizer."""

from __future__ import annotations

import os
import re
from array import array

# A blank between two other characters starts a new word for byte-level
# tokenizers, so a text may be cut there and the pieces encoded one by one.
LONE_BLANKS = re.compile(r"(?<=\S)(?= \S)")

MARKS = ".,;:!?"


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class UnevenBlanks(Exception):
    """Not every blank of a text stands alone between two words."""


class WordCodes(dict):
    """For each word, the token ids (little-endian, four bytes each) of a blank and the word."""

    MOST = 1_000_000  # words remembered; later new ones are encoded each time they occur

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.marks = {mark: self.ids(mark) for mark in MARKS}

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise UnevenBlanks
        mark = self.marks.get(word[-1])
        # A mark after letters is a word of its own to the tokenizer, so the letters are encoded once for all marks.
        found = self[word[:-1]] + mark if mark and word[:-1].isalpha() else self.ids(" " + word)
        if len(self) < self.MOST:
            self[word] = found
        return found


def encode(codes: WordCodes, text: str) -> bytes:
    """The ids of a whole text, equal to encoding it in one piece."""
    first, *rest = text.split(" ")
    try:
        if first[-1:].isspace():
            raise UnevenBlanks
        return (codes.ids(first) if first else b"") + b"".join(map(codes.__getitem__, rest))
    except UnevenBlanks:
        first, *rest = LONE_BLANKS.split(text)
        return codes.ids(first) + b"".join(
            [codes.ids(part) if part[-1].isspace() else codes[part[1:]] for part in rest])


def word_codes(definition: str) -> WordCodes:
    """The encoder of a tokenizer definition, kept in the Python worker for its next tasks (see ``forget_words``)."""
    import sys
    held = sys.__dict__.setdefault("_word_codes", {})
    key = hash(definition)
    if key not in held:
        held.clear()
        held[key] = WordCodes(definition)
    return held[key]


def forget_words() -> None:
    """Free what ``word_codes`` keeps; for tasks that need the memory themselves."""
    import sys
    sys.__dict__.pop("_word_codes", None)


def read_definition(path: str | None) -> str:
    """The text of a tokenizer file (the default one for None), to be sent to the executors."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()

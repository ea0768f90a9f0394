"""Small made-up documents with nulls, repeats, empty and long texts, and columns named like internal ones."""

import random

SYLLABLES = {"en": ["the", "and", "ing", "tion", "her", "st"], "de": ["der", "ung", "sch", "ein", "keit", "zu"]}
COLUMNS = ("doc_id long, text string, lang string, source string, n long, set_id string, row string, words string, "
           "print string, text_key string, label string, verdict string, copy_id long, m string")


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def document_rows() -> list[tuple]:
    base = prose(1, 120)
    edited = base.replace(base.split(" ")[60], "changed", 1)
    texts = [(1, base, "en"), (2, base.upper(), "en"), (3, edited, "en"), (4, None, "en"), (5, "", None),
             (6, " \n\t ", None), (7, "short text", "en"), (8, "Short  text", "en"), (9, prose(2, 30_000, "de"), "de"),
             (10, prose(3, 200, "de"), None), (10, prose(3, 200, "de"), None), (None, prose(4, 80), "en"),
             (11, "  1234 \U0001f600 \0 !!", "en")]
    texts += [(100 + k, prose(100 + k, 150, ("en", "de")[k % 2]), ("en", "de")[k % 2]) for k in range(40)]
    return [(doc_id, text, lang, "s", 1, *["x"] * 7, 0, "x") for doc_id, text, lang in texts]


def documents(spark):
    return spark.createDataFrame(document_rows(), COLUMNS)


def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)

"""Word shingles of texts, for near-copy search."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors get the functions themselves, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5


def words_of(text: str) -> list[str]:
    """NFKC, case-folded, white space collapsed, split into words."""
    return unicodedata.normalize("NFKC", text).casefold().split()


def shingle_set(words: list[str], k: int = SHINGLE_WORDS) -> list[str]:
    """Distinct runs of ``k`` consecutive words, in first-seen order."""
    return list(dict.fromkeys(" ".join(words[i:i + k]) for i in range(len(words) - k + 1)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def text_shingles(texts: pd.Series) -> pd.Series:
    """Shingle set of each text (empty for null and for fewer than five words)."""
    return texts.map(lambda text: shingle_set(words_of(text)) if text is not None else [])

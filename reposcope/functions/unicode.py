"""Unicode normalisation as Arrow-batched pandas UDFs.

Spark has no built-in NFC/NFKC normalisation or full case folding, so these
run in Python over Arrow batches, but only for non-ASCII values: NFC and
NFKC leave ASCII unchanged and case folding equals lower-casing there, so
ASCII values, by far the most common, are handled by Spark's own
expressions.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Python workers rebuild this module's UDFs from their pickled code, so they
# run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc_fold(value: str) -> str:
    if value.isascii():
        return value.lower()
    return unicodedata.normalize("NFC", value).casefold()


def _nfkc(value: str) -> str:
    if value.isascii():
        return value
    return unicodedata.normalize("NFKC", value)


def _nfkc_fold(value: str) -> str:
    if value.isascii():
        return value.lower()
    return unicodedata.normalize("NFKC", value).casefold()


def _nfc(value: str) -> str:
    if value.isascii():
        return value
    return unicodedata.normalize("NFC", value)


def _fold(value: str) -> str:
    return value.lower() if value.isascii() else value.casefold()


@F.pandas_udf(T.StringType())
def _nfc_casefold_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfc_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfkc_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfkc, na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfkc_casefold_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfkc_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfc, na_action="ignore")


@F.pandas_udf(T.StringType())
def _casefold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


def _with_ascii_path(udf, ascii_form):
    """Run ``udf`` only on non-ASCII values; ASCII values take ``ascii_form`` in the JVM.

    A value is ASCII when its UTF-8 byte length equals its character count.
    The UDF still sees every Arrow batch, but ASCII values reach it as nulls,
    so nearly all of the work stays in generated code.
    """
    def apply(col: Column | str) -> Column:
        col = F.col(col) if isinstance(col, str) else col
        ascii_only = F.octet_length(col) == F.char_length(col)
        return F.coalesce(udf(F.when(~ascii_only, col)), F.when(ascii_only, ascii_form(col)))
    apply.__doc__ = udf.__doc__
    return apply


def _same(col: Column) -> Column:
    return col


nfc_casefold = _with_ascii_path(_nfc_casefold_udf, F.lower)
nfc_casefold.__doc__ = "NFC, then full Unicode case folding."
nfkc = _with_ascii_path(_nfkc_udf, _same)
nfkc.__doc__ = "NFKC compatibility normalisation (full-width forms, no-break spaces)."
nfkc_casefold = _with_ascii_path(_nfkc_casefold_udf, F.lower)
nfkc_casefold.__doc__ = "NFKC, then full Unicode case folding."
nfc = _with_ascii_path(_nfc_udf, _same)
nfc.__doc__ = "NFC canonical composition."
casefold = _with_ascii_path(_casefold_udf, F.lower)
casefold.__doc__ = "Full Unicode case folding without normalisation."


def strip_space(col: Column) -> Column:
    """Leading and trailing Unicode white space removed."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_space(col: Column) -> Column:
    """Runs of Unicode white space (line breaks included) as one space, trimmed."""
    return strip_space(F.regexp_replace(col, r"(?U)\s+", " "))

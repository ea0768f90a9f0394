"""Canonical page URLs, so that copies found on one page count once."""

from __future__ import annotations

import sys
import unicodedata
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from reposcope.functions.keys import url_host

# Python workers rebuild this module's UDFs from their pickled code, so they
# run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Characters kept as they are when a path is percent-encoded again: the
# unreserved and sub-delimiter characters of RFC 3986, ':' and '@', and '/'.
PATH_SAFE = "/:@!$&'()*+,;=-._~"

# Query parameters that only track how a visitor arrived.
TRACKING_EXACT = ["ref", "fbclid"]
TRACKING_PREFIX = "utm_"


def _canonical_path(path: str) -> str:
    decoded = unquote(path, encoding="utf-8", errors="replace")
    decoded = unicodedata.normalize("NFC", decoded)
    if len(decoded) > 1:
        decoded = decoded.rstrip("/") or "/"
    if not decoded:
        decoded = "/"
    return quote(decoded, safe=PATH_SAFE, encoding="utf-8")


@F.pandas_udf(T.StringType())
def canonical_path(s: pd.Series) -> pd.Series:
    """Path percent-decoded, NFC, percent-encoded as UTF-8, trailing '/' removed (root kept)."""
    return s.map(_canonical_path, na_action="ignore")


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)


def url_query(url: Column) -> Column:
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def canonical_query(query: Column) -> Column:
    """Query without tracking parameters, the rest sorted by name (then by value)."""
    params = F.filter(F.split(query, "&"), lambda p: p != "")
    named = F.transform(params, lambda p: F.struct(F.substring_index(p, "=", 1).alias("name"),
                                                   p.alias("param")))
    kept = F.filter(named, lambda s: ~(s["name"].startswith(TRACKING_PREFIX)
                                       | s["name"].isin(*TRACKING_EXACT)))
    return F.array_join(F.transform(F.array_sort(kept), lambda s: s["param"]), "&")


def canonical_url(url: Column) -> Column:
    """https://host/path[?query] with host as in ``url_host`` and no fragment."""
    query = canonical_query(url_query(url))
    base = F.concat(F.lit("https://"), url_host(url), canonical_path(url_path(url)))
    return F.when(query == "", base).otherwise(F.concat(base, F.lit("?"), query))

"""Builders of small input tables for tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib

from reposcope.sources.tables import FILE_TEXTS, FILE_VERSIONS

T0 = dt.datetime(2024, 1, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def version(vid, repo, commit, path, change, committed_h, observed_h, *, old_path=None,
            content=None, size=None, author="ann", message="msg", mirror="m1.example"):
    """One file_versions row; times in hours after 2024-01-01."""
    committed = dt.datetime(1970, 1, 1) if committed_h is None else at(committed_h)
    return (vid, repo, commit, path, change, old_path, size,
            content if content is None else sha(content), author, committed, at(observed_h),
            message, mirror)


def versions_df(spark, rows):
    return spark.createDataFrame(rows, FILE_VERSIONS)


def texts_df(spark, rows):
    """rows: (content_sha256, fetched_h, byte_length, encoding, body)."""
    return spark.createDataFrame([(h, at(t), n, e, b) for h, t, n, e, b in rows], FILE_TEXTS)

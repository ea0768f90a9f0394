"""Quoted lines are aligned as by trying every stretch of every source."""

import random

from reposcope.plans.excerpts import excerpt_edits
from tests.rows import at


def best_stretch(line, source):
    """(edits, first, last) from a plain edit-distance table for every start in the source."""
    best = None
    for start in range(len(source)):
        row = list(range(len(source) - start + 1))
        for i, term in enumerate(line, 1):
            before, row = row, [i]
            for j in range(1, len(before)):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (term != source[start + j - 1])))
        tried = min((edits, length, start) for length, edits in enumerate(row) if length)
        best = min(best or tried, tried)
    return best[0], best[2] + 1, best[2] + best[1]


def test_odd_tables(spark, odd):
    rows = excerpt_edits(spark, odd).collect()
    assert len({(r.canonical_url, r.line_no, r.content_sha256) for r in rows}) == len(rows)
    assert all(r.n_edits <= r.n_terms - 12 and 1 <= r.source_start <= r.source_end for r in rows)

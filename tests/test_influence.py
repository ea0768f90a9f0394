"""Ranks equal the solution of the same equations as a small matrix."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from reposcope.operators.changes import change_log
from reposcope.plans.influence import build_copy_influence
from reposcope.sources import read_table
from tests.rows import version, versions_df


def expected(rows):
    """repo_id -> (contents copied from it, copiers, rank)."""
    repos = sorted({row.repo_id for row in rows})
    holders, dated = defaultdict(set), defaultdict(list)
    for row in rows:
        if row.content_sha256 is not None and row.change != "D":
            holders[row.content_sha256].add(row.repo_id)
            if row.committed_at is not None:
                dated[row.content_sha256].append((row.committed_at, row.repo_id))
    links, contents = Counter(), Counter()
    for content, found in dated.items():
        source = min(found)[1]
        copiers = holders[content] - {source}
        contents[source] += bool(copiers)
        links.update((copier, source) for copier in copiers)
    place, n = {repo: k for k, repo in enumerate(repos)}, len(repos)
    matrix = np.zeros((n, n))
    for (copier, source), count in links.items():
        matrix[place[source], place[copier]] = count
    totals = matrix.sum(axis=0)
    matrix = np.where(totals > 0, matrix / np.maximum(totals, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    return {repo: (contents[repo], sum(source == repo for _, source in links), ranks[k]) for repo, k in place.items()}


def check(ch):
    found, want = build_copy_influence(ch).collect(), expected(ch.collect())
    assert {row.repo_id: (row.n_contents, row.n_copiers) for row in found} == {k: v[:2] for k, v in want.items()}
    assert all(row.influence == pytest.approx(want[row.repo_id][2], rel=0.001) for row in found)
    assert len(found) == len(want) and sum(row.influence for row in found) == pytest.approx(1)


def test_copies_of_copies_and_cycles(spark):
    rows = [version(1, 1, "a", "x", "A", 1, 9, content="one"), version(2, 2, "b", "x", "A", 2, 9, content="one"),
            version(3, 2, "c", "y", "A", 1, 9, content="two"), version(4, 1, "d", "y", "A", 3, 9, content="two"),
            version(5, 3, "e", "x", "A", 3, 9, content="two"), version(6, 4, "f", "x", "A", None, 9, content="one"),
            version(7, 5, "g", "x", "D", 3, 9), version(8, 6, "h", "x", "A", 1, 9, content="one")]
    check(change_log(versions_df(spark, rows + rows[:3])))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_tables(spark, request, folder):
    check(change_log(read_table(spark, request.getfixturevalue(folder), "file_versions")))

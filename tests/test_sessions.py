"""Commit sessions on built commits, against a direct walk."""

import datetime as dt

from reposcope.plans.change_log import build_commit_sessions
from tests.rows import at

SCHEMA = "repo_id long, commit_id string, committed_at timestamp_ntz, author string, n_files long"


def _walk(commits):
    out = {}
    for repo, author in {(c[0], c[3].strip().lower()) for c in commits}:
        mine = sorted((c[2], c[1], c[4]) for c in commits if (c[0], c[3].strip().lower()) == (repo, author))
        start = prev = None
        for t, _, n in mine:
            if prev is None or t - prev > dt.timedelta(minutes=60):
                start = t
                out[(repo, author, start)] = [t, 0, 0]
            out[(repo, author, start)][0] = t
            out[(repo, author, start)][1] += 1
            out[(repo, author, start)][2] += n
            prev = t
    return sorted((k[0], k[1], k[2], v[0], v[1], v[2]) for k, v in out.items())


def test_sessions_match_walk(spark):
    # Made-up commits.
    commits = [(1, f"a{i}", at(i * 0.5), "Bot", 1) for i in range(200)]        # one long session
    commits += [(1, "b1", at(0), "ann", 2), (1, "b2", at(1), "ANN ", 3),        # exactly 60 minutes
                (1, "b3", at(2.01), "ann", 1), (1, "b4", at(2.01), "ann", 1),   # a gap, then a tie
                (2, "c1", at(5), "ann", 1), (1, "n1", None, "ann", 1), (1, "n2", at(3), None, 1)]
    df = spark.createDataFrame(commits, SCHEMA)
    got = sorted(tuple(r) for r in build_commit_sessions(df).collect())
    valid = [c for c in commits if c[2] is not None and c[3] is not None]
    assert got == _walk(valid)

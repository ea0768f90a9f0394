"""Content origin and origin credit checked on built change records."""

from reposcope.operators.changes import change_log
from reposcope.plans.catalog import build_clean_repositories
from reposcope.plans.change_log import build_content_origin, build_shared_contents, content_origin_repos
from reposcope.plans.reposts import build_origin_credit_audit
from reposcope.sources import read_table
from reposcope.sources.tables import REPOSITORIES, REPOST_SIGHTINGS
from tests.rows import T0, at, sha, version, versions_df


def test_origin_is_the_earliest_valid_commit(spark):
    # Made-up records: content "x" in three repositories, the copy with a bad
    # clock not placeable; "y" in one repository only; "z" only with bad clocks.
    rows = [
        version(1, 1, "a1", "lib/x.py", "A", None, 0, content="x", size=1),
        version(2, 2, "b1", "src/x.py", "A", 3, 3, content="x", size=1),
        version(3, 2, "b2", "src/y.py", "R", 5, 5, old_path="src/x.py", content="x", size=1),
        version(4, 3, "c1", "x.py", "M", 7, 8, content="x", size=1),
        version(5, 3, "c2", "y.py", "A", 1, 1, content="y", size=1),
        version(6, 3, "c3", "y2.py", "A", 2, 2, content="y", size=1),
        version(7, 1, "a2", "z.py", "A", None, 1, content="z", size=1),
        version(8, 2, "b3", "z.py", "A", None, 2, content="z", size=1),
    ]
    got = {r.content_sha256: tuple(r)[1:]
           for r in build_content_origin(change_log(versions_df(spark, rows))).collect()}
    assert got == {
        sha("x"): (2, "src/x.py", "b1", at(3), 3, at(7)),
        sha("z"): (None, None, None, None, 2, None),
    }


def test_copies_credit_the_origin(spark):
    # Made-up handles and records: "x" starts in ann's repository 1 and is
    # copied into bob's repository 2; "w" starts in repository 3, which the
    # catalog lacks; "v" was never committed.
    repos = spark.createDataFrame([(1, "Ann", "notes", T0, None, None), (2, "bob", "wiki", T0, None, None)],
                                  REPOSITORIES)
    rows = [
        version(1, 1, "a1", "x.md", "A", 0, 0, content="x", size=1),
        version(2, 2, "b1", "x.md", "A", 5, 5, content="x", size=1),
        version(3, 3, "c1", "w.md", "A", 1, 1, content="w", size=1),
    ]
    sightings = spark.createDataFrame([
        (10, T0, "https://a.example/1", 2, sha("x"), "e", "via ann/notes", None),
        (11, T0, "https://a.example/2", 2, sha("x"), "e", "via bob/wiki", None),
        (12, T0, "https://a.example/3", 1, sha("x"), "e", None, None),
        (13, T0, "https://a.example/4", None, sha("x"), "e", "thanks @Ann", None),
        (14, T0, "https://a.example/5", 2, sha("w"), "e", "via bob", None),
        (15, T0, "https://a.example/6", 2, sha("v"), "e", "via bob", None),
        (16, T0, "https://a.example/7", 2, None, "e", "via bob", None),
    ], REPOST_SIGHTINGS)
    origins = content_origin_repos(change_log(versions_df(spark, rows)))
    got = {r.sighting_id: tuple(r)[1:] for r in build_origin_credit_audit(
        sightings, build_clean_repositories(repos), origins).collect()}
    assert got == {
        10: (2, 1, False, "credited"),
        11: (2, 1, False, "uncredited"),
        12: (1, 1, True, "uncredited"),
        13: (None, 1, False, "credited"),
        14: (2, 3, False, "unknown"),
    }


def _origin_agrees_with_shared_contents(spark, root):
    ch = change_log(read_table(spark, root, "file_versions")).cache()
    shared = {r.content_sha256: r for r in build_shared_contents(ch).collect()}
    origins = build_content_origin(ch).collect()
    assert origins
    for o in origins:
        s = shared[o.content_sha256]
        assert s.n_repos == o.n_repos
        assert s.first_seen_at == o.origin_committed_at


def test_origin_agrees_with_shared_contents(spark, sf001):
    _origin_agrees_with_shared_contents(spark, sf001)


def test_origin_agrees_with_shared_contents_on_odd_tables(spark, odd):
    _origin_agrees_with_shared_contents(spark, odd)

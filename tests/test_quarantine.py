"""Change records that cannot enter the change log, on built rows."""

from reposcope.plans.change_log import build_file_version_quarantine
from tests.rows import version, versions_df


def test_one_row_and_reason_per_bad_record(spark):
    # Made-up records: one for each reason (two of them delivered twice), one with two faults, one good.
    rows = [
        version(1, None, "c", "p", "A", 0, 1), version(2, 1, None, "p", "A", 0, 1),
        version(3, 1, "c", None, "A", 0, 1), version(4, 1, "c", "p", None, 0, 1),
        version(5, 1, "c", "p", "X", 0, 1), version(6, None, "c", None, "X", 0, 1),
        version(7, 1, "c", "p", "A", 0, 1),
    ]
    got = build_file_version_quarantine(versions_df(spark, rows + rows[:2])).collect()
    assert sorted((r.version_id, r.reason) for r in got) == [
        (1, "null repo_id"), (2, "null commit_id"), (3, "null path"), (4, "null change"),
        (5, "unknown change"), (6, "null repo_id")]

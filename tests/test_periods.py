"""Steady periods equal the best of all possible splits."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from reposcope.operators.changes import change_log
from reposcope.plans.periods import activity_change_points, best_periods, build_activity_change_points
from tests.rows import version, versions_df


def cost(series, breaks):
    """Negative log-likelihood of a split, without the parts that all splits share, plus its charge."""
    edges = [0, *breaks, len(series)]
    sums = [(sum(series[a:b]), b - a) for a, b in itertools.pairwise(edges)]
    return len(breaks) * math.log(len(series)) - sum(n * math.log(n / length) for n, length in sums if n)


@pytest.mark.parametrize("seed", range(40))
def test_equals_trying_all_splits(seed):
    draw = random.Random(seed)
    series = [draw.choice([1, 7])] + [draw.choice(level) for level in draw.choices([[0], [0, 1], [5, 9], [30]], k=3) for _ in range(draw.randint(1, 4))]
    active = np.array([k for k, n in enumerate(series) if n])
    found = best_periods(active + 100, np.array(series)[active], 99 + len(series))
    assert [a for a, _, _ in found] == [100] + [b + 1 for _, b, _ in found[:-1]] and found[-1][1] == 99 + len(series)
    assert [n for _, _, n in found] == [sum(series[a - 100:b - 99]) for a, b, _ in found]
    best = min(cost(series, breaks) for k in range(len(series)) for breaks in itertools.combinations(range(1, len(series)), k))
    assert cost(series, [a - 100 for a, _, _ in found[1:]]) == pytest.approx(best)


def test_trends(spark):
    week, rows = 7 * 24, []  # 2024-01-01 is a Monday
    for start, weeks, commits in [(0, 10, 1), (10, 10, 12), (40, 10, 12), (50, 20, 2)]:
        rows += [(start + w) * week + c for w in range(weeks) for c in range(commits)]
    records = [version(k, 1, f"c{k}", path, "M", hour, 120 * week) for k, hour in enumerate(rows) for path in "a"]
    records += [version(9000, 1, "c0", "b", "A", 0, 1), version(9001, 2, "x", "a", "A", None, 1), version(9002, 3, "y", "a", "A", 120 * week, 1)]
    found = build_activity_change_points(change_log(versions_df(spark, records + records[:5]))).orderBy("repo_id", "period").collect()
    monday = lambda n: dt.date(2024, 1, 1) + dt.timedelta(weeks=n)
    assert [tuple(row) for row in found] == [
        (1, 1, monday(0), monday(9), 10, 1.0, "taken up"), (1, 2, monday(10), monday(19), 120, 12.0, "sped up"),
        (1, 3, monday(20), monday(39), 0, 0.0, "paused"), (1, 4, monday(40), monday(49), 120, 12.0, "sped up"),
        (1, 5, monday(50), monday(69), 40, 2.0, "slowed down"), (1, 6, monday(70), monday(120), 0, 0.0, "abandoned"),
        (3, 1, monday(120), monday(120), 1, 1.0, "taken up")]


def test_every_dated_commit_counts_once(spark, odd):
    from reposcope.plans.inputs import changes
    commits = changes(spark, odd).filter("committed_at is not null").select("repo_id", "commit_id").distinct().count()
    assert sum(row.n_commits for row in activity_change_points(spark, odd).collect()) == commits

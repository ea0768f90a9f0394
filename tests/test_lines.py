"""Line changes and authorship equal a plain walk through every file's versions."""

import random
from collections import Counter

import pytest
from reposcope.plans import lines


def common_length(old, new):
    row = [0] * (len(old) + 1)
    for line in new:
        before = row[:]
        for at, other in enumerate(old):
            row[at + 1] = before[at] + 1 if line == other else max(before[at + 1], row[at])
    return row[-1]


def test_line_difference_equals_dynamic_program():
    draw = random.Random(8)
    for _ in range(400):
        old = [draw.choice("abcde") for _ in range(draw.randint(0, 90))]
        new = old[:] if draw.random() < 0.5 else [draw.choice("abcdx") for _ in range(draw.randint(0, 90))]
        for _ in range(draw.randint(0, 6)):
            new.insert(draw.randint(0, len(new)), draw.choice("abz"))
            del new[draw.randrange(len(new))]
        common = common_length(old, new)
        assert lines.changed_lines(old, new) == (len(new) - common, len(old) - common)


def test_long_texts_are_compared_whole():
    old = [str(k) for k in range(30_000)]
    new = ["first", *old[:10_000], *[""] * 5000, *old[10_001:], "last"]
    assert lines.changed_lines(old, new) == (5002, 1)


def walk(ch, texts):
    """Expected line changes and authorship, by replaying all changes in order."""
    order = sorted(ch, key=lambda c: (c.committed_at is not None, c.committed_at or 0, c.first_observed_at, c.version_id))
    state, before, changes = {}, {}, {}
    for c in order:
        source = c.old_path if c.change == "R" else c.path
        earlier = state.get((c.repo_id, source)) if source is not None else None
        before[c.version_id] = earlier
        old = texts.get(earlier.content_sha256) if earlier else ""
        new = "" if c.change == "D" else texts.get(c.content_sha256)
        if old is not None and new is not None:
            a, b = ([part for part in text.split("\n")] for text in (old, new))
            a, b = (part[:-1] if not part[-1] else part for part in (a, b))
            common = common_length(a, b)
            changes[c.repo_id, c.commit_id, c.path, c.change] = (len(b) - common, len(a) - common)
        if c.change in "DR" and source is not None:
            state.pop((c.repo_id, source), None)
        if c.change != "D":
            state[c.repo_id, c.path] = c
    authors = {}
    filled = lambda text: [line.rstrip() for line in text.split("\n") if line.rstrip()]
    for (repo, path), live in state.items():
        if live.content_sha256 not in texts:
            continue
        for line, n in Counter(filled(texts[live.content_sha256])).items():
            at, origin = live, live
            while at:
                text = texts.get(at.content_sha256)
                if text is not None and line not in filled(text):
                    break
                origin = at if text is not None else origin
                at = before[at.version_id]
            authors[repo, path, line] = (n, origin.commit_id, origin.author, origin.committed_at)
    return changes, authors

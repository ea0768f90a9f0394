"""Copy clusters on built histories, against union-find."""

from reposcope.operators.changes import change_log
from reposcope.plans.graph import build_content_copy_graph
from tests.rows import version, versions_df


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_chain_star_and_singletons(spark):
    # Made-up repositories and contents.
    rows, vid, pairs = [], 0, []
    # A chain 100 - 101 - ... - 139, linked by one content per neighbour pair.
    for i in range(100, 139):
        for repo in (i, i + 1):
            vid += 1
            rows.append(version(vid, repo, f"c{vid}", f"f{i}.txt", "A", 1, 1, content=f"link{i}", size=1))
        pairs.append((i, i + 1))
    # One content shared by twenty repositories, one of them also in the chain.
    for repo in [120] + list(range(200, 219)):
        vid += 1
        rows.append(version(vid, repo, f"c{vid}", "shared.txt", "M", 2, 2, content="shared", size=1))
        pairs.append((120, repo))
    # Deletes and unique contents link nothing.
    rows.append(version(vid + 1, 300, "d", "shared.txt", "D", 3, 3))
    rows.append(version(vid + 2, 301, "u", "own.txt", "A", 3, 3, content="own", size=1))
    got = {r.repo_id: (r.cluster_id, r.cluster_size)
           for r in build_content_copy_graph(change_log(versions_df(spark, rows))).collect()}
    assert got == _union_find(pairs)

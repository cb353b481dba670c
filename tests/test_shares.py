"""Share chains against a brute-force walk, including cycles and dangling parents."""

import random

from eventfold.operators.shares import share_roots, share_tree_sizes


def brute_force(parent):
    out = {}
    for start, p in parent.items():
        if p is None:
            continue
        seen, cur, steps = {start}, p, 1
        while True:
            if cur not in parent:
                out[start] = (None, None, "dangling")
                break
            if parent[cur] is None:
                out[start] = (cur, steps, "rooted")
                break
            if cur in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(cur)
            cur, steps = parent[cur], steps + 1
    return out


def test_share_roots_match_brute_force(spark):
    rnd = random.Random(7)
    parent = {f"o{i}": None for i in range(5)}
    for i in range(60):
        parent[f"s{i}"] = rnd.choice(list(parent))
    for i in range(40):
        parent[f"c{i}"] = f"c{(i + 1) % 40}" if i < 39 else "c0"
    parent["tail"] = "c5"
    parent["lost"] = "missing"
    parent["lost2"] = "lost"
    chain = [f"d{i}" for i in range(200)]
    parent[chain[0]] = "o0"
    for a, b in zip(chain[1:], chain):
        parent[a] = b
    nodes = spark.createDataFrame(list(parent.items()), "post_id string, parent string")
    got = {r.post_id: (r.root_post_id, r.depth, r.outcome) for r in share_roots(nodes).collect()}
    assert got == brute_force(parent)
    sizes = {r.root_post_id: (r.shares, r.max_depth) for r in share_tree_sizes(share_roots(nodes)).collect()}
    want = {}
    for root, depth, outcome in brute_force(parent).values():
        if outcome == "rooted":
            n, d = want.get(root, (0, 0))
            want[root] = (n + 1, max(d, depth))
    assert sizes == want

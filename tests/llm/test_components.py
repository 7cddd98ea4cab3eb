"""Test union-find and key collision detection across partitions, batches and hot keys."""

import random
from collections import defaultdict

import pyarrow as pa

from loanrisk.llm import components
from loanrisk.llm.arrays import mix64
from loanrisk.llm.collisions import find_key_collisions
from tests.llm.corpus import documents, connected_components


def test_union_find_handles_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 50)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(400)] + [
        (-1, -node) for node in range(1, 500)
    ]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    roots = components.union_find(
        documents(spark, 2 * edges, "one long, other long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(node for node, _ in roots) == sorted(nodes)
    expected = connected_components(nodes, edges)
    assert all(expected[node] == expected[root] for node, root in roots)
    assert len({root for _, root in roots}) == len(set(expected.values()))


def test_key_collisions_report_first_owner_including_hot_keys(spark):
    rng = random.Random(0)
    rows = [
        (0 if owner % 3 == 1 else rng.randrange(2000), owner) for owner in range(1500)
    ]
    owners = defaultdict(list)
    for value, owner in rows:
        owners[value].append(owner)

    def hash_keys(batches):
        return (
            pa.record_batch({"key": mix64(batch[0].to_numpy()), "owner": batch[1]})
            for batch in batches
        )

    collisions = find_key_collisions(
        documents(spark, rows, "value long, owner long"), hash_keys, len(rows)
    )
    expected = [
        (owner, min(group))
        for group in owners.values()
        if len(group) > 1
        for owner in group
    ]
    assert sorted(collisions.select("owner", "first_owner").collect()) == sorted(
        expected
    )

"""Tests for connected components on graphs that span multiple partitions."""

import random
from itertools import pairwise

from emberlog.operators.components import connected_components
from tests.support.tables import collect_tuples


def reference_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_handles_long_chains_hubs_and_cycles_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *[(2500, spoke) for spoke in range(2000, 2300)],
        *[(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)],
        (9000, 9000),
        (1, 0),
    ]
    roots_df = connected_components(
        session.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_tuples(roots_df) == reference_roots(edges)


def test_string_nodes_use_binary_ordering(spark):
    unicode_edge = ("\N{THERMOMETER}", "\N{FULLWIDTH DIGIT SEVEN}")
    edges = [unicode_edge, ("a", ""), ("a", "B"), ("nan", "None"), ("x\0a", "x\0b")]
    roots_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert collect_tuples(roots_df) == reference_roots(edges)

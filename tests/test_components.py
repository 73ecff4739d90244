"""Connected components against plain Python."""

import numpy as np
import pytest

from textloom.operators.components import components


def smallest_reachable(nodes, links):
    found = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@pytest.mark.parametrize("seed", [0, 1])
def test_components(spark, seed):
    rng = np.random.default_rng(seed)
    names = rng.permutation(2000)
    chain = [(int(names[i]), int(names[i + 1])) for i in range(0, 600) if i % 50]
    hub = [(int(names[700]), int(x)) for x in names[701:900]]
    loose = [(int(a), int(b)) for a, b in rng.choice(names[900:], (300, 2))]
    links = chain + hub + loose + [(5, 5), chain[0], chain[0][::-1]]
    df = spark.createDataFrame(links, "x long, y long").repartition(16)
    expected = {k: v for k, v in smallest_reachable({x for pair in links for x in pair}, links).items() if k != v}
    got = components(df).collect()
    assert len(got) == len(expected) and {r["node"]: r["component"] for r in got} == expected


def test_components_without_merged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        test_components(spark, 2)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

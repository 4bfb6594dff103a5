"""Connected components of shapes that need many rounds when labels only creep along edges."""

from __future__ import annotations

import random

from txnflow.operators.graph import connected_components
from txnflow.session import new_run_dir
from txnflow.sources.tables import TableStore


def test_chain_in_random_order_is_one_component(spark):
    nodes = list(range(400))
    random.Random(5).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (1000, 1001)], "src long, dst long")
    found = connected_components(edges, TableStore(spark, new_run_dir(spark, "ring")))
    assert {r["component"] for r in found.where("node < 1000").collect()} == {0}
    assert {r["component"] for r in found.where("node >= 1000").collect()} == {1000}

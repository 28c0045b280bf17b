"""Connected components of a graph of links, by rounds of star contraction.

Each round points every node's larger neighbours, then its smaller ones, at its
smallest neighbour, until only stars are left: about log(n) rounds.  Before the
first round each task replaces its links by a spanning forest of them, so long
chains and repeated links are gone before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.session import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node to the smallest node it reaches within the batch."""
    for batch in batches:
        root: dict = {}

        def find(x):
            while (up := root.setdefault(x, x)) != x:
                root[x] = x = root[up]
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
        pairs = [(x, r) for x in list(root) if (r := find(x)) != x]
        if pairs:
            yield pa.record_batch([pa.array(c, batch.schema.field(0).type) for c in zip(*pairs)], ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links in the first two columns; the component is its smallest node.

    Links may repeat, run either way or join a node to itself; nodes are of any type with an order.
    """
    a, b = links.columns[:2]
    kind = links.schema[a].dataType.simpleString()
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")
    edges = stored(links.mapInArrow(_forest, f"u {kind}, v {kind}").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(smallest.select("u", "m")).where("u != v").distinct(), "links")
    # Only stars are left: each edge leads from a node to its component.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )

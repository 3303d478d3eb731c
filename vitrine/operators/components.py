"""Connected components of an edge list, as distributed joins over shrinking edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrine.plans.lineage import checkpointed

# Edges that need no more joins: 16 MB of them when ids are numbers.
FEW_EDGES = 1_000_000


def connected_components(edges: DataFrame, few_edges: int = FEW_EDGES) -> DataFrame:
    """One row (node, component) per node of ``edges`` (a, b); component is the smallest node reachable.

    Each round ranks the nodes at random, lets every node follow the
    lowest-ranked node among itself and its neighbours, and replaces the ends
    of each edge by the nodes they follow. Edges inside a group vanish, so the
    edge list shrinks by a constant factor per round in expectation, whatever
    the shape of the graph. No pairs are formed within a group, and every join
    reads checkpointed inputs straight from their shuffles, so adaptive execution
    can split the partition of a node with very many edges. Once at most
    ``few_edges`` are left, a task joins their ends directly: for so few, each
    further round would cost the driver a dozen jobs and hardly any work.
    Afterwards the rounds are put together from the last one back, one join each,
    so the tables joined shrink like the edges and no plan grows with the number
    of rounds. Rows with a NULL end and self-links only name their nodes; an
    empty edge list gives an empty result.
    """
    named = checkpointed(edges.where("a IS NOT NULL OR b IS NOT NULL").select(
        F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")))
    links, followed = named, []
    while links.count() > few_edges:
        if not followed:
            links = checkpointed(_undirected(links))
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(followed)), F.col(c)), F.col(c).alias("id"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        follow = checkpointed(both.groupBy("a").agg(F.min(rank("b")).alias("low")).select(
            "a", F.least(rank("a"), F.col("low"))["id"].alias("to")))
        # Both sides are large in a large graph; as merge joins they leave nothing with the driver in a small one.
        step = follow.hint("merge")
        ends = links.join(step, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        links = checkpointed(_undirected(ends.join(step, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))))
        followed.append(follow)

    schema = StructType([StructField(c, edges.schema["a"].dataType) for c in ("node", "component")])
    rest = links.coalesce(1).mapInArrow(_smallest_reachable, schema)
    if not followed:
        return rest
    roots = checkpointed(rest.toDF("a", "to"))
    while followed:
        roots = checkpointed(followed.pop().join(roots.toDF("to", "root").hint("merge"), "to", "left").select(
            "a", F.coalesce("root", "to").alias("to")))
    nodes = named.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = checkpointed(nodes.join(roots.toDF("node", "root").hint("merge"), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest.hint("merge"), "root").select("node", "component")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _smallest_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) of the edges in all batches: groups join their smallest neighbour until none has a smaller one."""
    edges = [b for b in batches if b.num_rows]
    if not edges:
        return
    ends = pa.chunked_array([b.column(i) for i in range(2) for b in edges])
    places = pc.rank(ends, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    a, b = np.split(places, 2)
    found = np.empty(places.max() + 1, np.int64)
    found[places] = np.arange(len(places))
    group, before = np.arange(len(found)), None
    while before is None or (group != before).any():
        before, group = group, group.copy()
        low = np.minimum(before[a], before[b])
        np.minimum.at(group, before[a], low)
        np.minimum.at(group, before[b], low)
        while (group[group] != group).any():
            group = group[group]
    yield from pa.table([ends.take(found), ends.take(found[group])], ["node", "component"]).to_batches(100_000)

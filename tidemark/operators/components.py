"""Connected components of an edge table.

First each task joins the nodes of the edges it reads, which leaves one edge a node: from the node to the smallest one
it is joined with. This repeats, with fewer tasks, as long as it at least halves the edges. If one task of bounded size
has read all edges, the components are complete.

Otherwise labels spread over the edges that are left. In each round every node takes the smallest label among itself
and its neighbours, then jumps to its label's label (pointer jumping), which roughly halves the remaining distance.
Rounds repeat until no label changes.

The result of every step is written as a table in the shared checkpoint folder and read back, so the plan stays one step
deep and a lost executor costs at most one step. A node with very many neighbours and a label with very many members are
both looked up by ``with_facts``, so neither puts its rows in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lookup import with_facts
from tidemark.session import scratch_path

EDGES_PER_TASK = 2_000_000

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _joined(edges: pa.Table) -> pa.RecordBatch:
    """(a, b) for every node ``a`` of the edges: ``b`` is the smallest node that they join it with."""
    ends = np.concatenate([edges[c].to_numpy() for c in ("a", "b")])
    nodes, place = np.unique(ends, return_inverse=True)
    a, b = place[:len(edges)], place[len(edges):]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    return pa.RecordBatch.from_arrays([pa.array(nodes, edges["a"].type), pa.array(nodes[label], edges["a"].type)], ["a", "b"])


def _join_in_tasks(edges: DataFrame, tasks: int, most: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if n and n + len(batch) > most:
                yield _joined(pa.Table.from_batches(held))
                held, n = [], 0
            held.append(batch)
            n += len(batch)
        if n:
            yield _joined(pa.Table.from_batches(held))

    return edges.coalesce(tasks).mapInArrow(run, edges.schema)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(node, label) for every node of ``edges``; label = smallest node of its component."""
    spark = edges.sparkSession
    root = scratch_path(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    e = written(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a != b"), "edges")
    n, before = e.count(), None
    while before is None or n <= before / 2:
        tasks = -(-n // edges_per_task) or 1
        joined = written(_join_in_tasks(e, tasks, edges_per_task), f"joined={n}")
        if tasks == 1:
            return joined.select(F.col("a").alias("node"), F.col("b").alias("label"))
        e = joined.where("a != b")
        n, before = e.count(), n

    both = written(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "both")
    # The first round needs no lookup: all labels are the nodes themselves.
    hooked = both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("label"), F.count(F.lit(1)).alias("degree"), F.lit(True).alias("hooked"))
    rnd = 0
    while True:
        rnd += 1
        hooked = written(hooked, f"hooked={rnd}")
        members = hooked.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
        parents = (hooked.where(F.col("node") != F.col("label"))
                   .select(F.col("node").alias("label"), F.col("label").alias("parent")).join(members, "label"))
        labels = written(with_facts(hooked, parents, "label", "members", ["node"]).select(
            "node", F.coalesce("parent", "label").alias("label"), "degree",
            (F.col("hooked") | F.col("parent").isNotNull()).alias("changed")), f"round={rnd}")
        if labels.where("changed").limit(1).count() == 0:
            return labels.select("node", "label")
        near = labels.select(F.col("node").alias("b"), F.col("label").alias("near"), "degree")
        near = (with_facts(both, near, "b", "degree", ["a"])
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        hooked = labels.join(near, "node").select(
            "node", F.least("label", "near").alias("label"), "degree", (F.col("near") < F.col("label")).alias("hooked"))

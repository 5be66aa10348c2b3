"""Sums over all subtrees of a forest by centroid decomposition.

A component's centroid is its deepest node with more than half of the component's
weight below it. What lies below it counts for the centroid and for all nodes on the
path from there to the component's top. Then the centroid is taken out, which leaves
components of at most half the weight, and each of them is treated likewise. So the
steps grow with the logarithm of the weight, however deep or wide the trees are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.staging import Staged

#: Components up to this weight are decomposed within a task.
TASK_WEIGHT = 50_000


def subtree_sums(nodes: DataFrame, lines: DataFrame, values: list[str], staged: Staged, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node's subtree.

    ``nodes`` is one tree: ``node``, ``parent`` (null: the top), ``line`` and
    ``depth`` (a line through the node, and its place there), ``weight`` and the
    values. ``weight`` is that of the whole subtree, and more than that of the
    children together. ``lines`` has the nodes of each line, from the top on:
    ``line``, ``depth``, ``node`` and ``parent``.

    Heavier components than ``task_weight`` are split by joins, all at once.
    """
    columns, total = ["node", "parent", "line", "depth", "weight", *values], [F.sum(x).alias(x) for x in values]
    rest, light, found = nodes.select(*columns, F.lit(b"").alias("component")), [], []
    while True:
        heavy = rest.groupBy("component").agg(F.max("weight").alias("whole"))
        rest = staged.keep(rest.join(heavy, "component"))
        light.append(rest.where(f"whole <= {task_weight}").select(*columns, "component"))
        rest = rest.where(f"whole > {task_weight}")
        if rest.isEmpty():
            break
        least = F.min(F.struct("weight", "node", "line", "depth")).alias("c")
        cuts = staged.keep(rest.where("2 * weight > whole").groupBy("component").agg(least))
        # the node just below the centroid's depth on a node's line tells whether, and below which child, it hangs
        below = lines.select("line", F.col("depth").alias("level"), F.col("node").alias("child"), F.col("parent").alias("hangs_from"))
        above = cuts.join(lines.withColumnRenamed("depth", "level"), (cuts["c.line"] == lines["line"]) & (F.col("level") < F.col("c.depth")))
        above = above.select("component", "node", F.lit(True).alias("above"))
        split = rest.join(cuts, "component").withColumn("level", F.col("c.depth") + 1)
        split = split.join(below, ["line", "level"], "left").join(above, ["component", "node"], "left")
        split = staged.keep(split.select(
            *columns, "component", "child", F.coalesce("above", F.lit(False)).alias("above"), (F.col("node") == F.col("c.node")).alias("centroid"),
            F.coalesce((F.col("depth") > F.col("c.depth")) & (F.col("hangs_from") == F.col("c.node")), F.lit(False)).alias("below"), F.col("c.weight").alias("cut"),
        ))
        gains = split.where("below or centroid").groupBy("component").agg(*total)
        found.append(split.where("above or centroid").select("node", "component").join(gains, "component").select("node", *values))
        rest = split.where("not centroid").withColumn("weight", F.expr("if(above, weight - cut, weight)"))
        rest = rest.withColumn("component", F.expr("if(below, child, component)")).select(*columns, "component")
    for part in light:
        dealt = part.select("component", "node", "parent", "weight", *values).repartition("component").sortWithinPartitions("component")
        found.append(dealt.mapInArrow(_in_tasks(values), f"node binary, {', '.join(f'{x} bigint' for x in values)}"))
    sums = found[0]
    for part in found[1:]:
        sums = sums.union(part)
    return sums.groupBy("node").agg(*total)


def _in_tasks(values: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summed(rows: pa.Table) -> pa.RecordBatch:
        names = rows["node"].to_pylist()
        places = {name: i for i, name in enumerate(names)}
        parents = np.array([places.get(x, -1) for x in rows["parent"].to_pylist()])
        sums = forest_sums(parents, rows["weight"].to_numpy(), np.stack([rows[x].to_numpy() for x in values], 1))
        return pa.record_batch({"node": pa.array(names, pa.binary()), **{x: pa.array(sums[:, i]) for i, x in enumerate(values)}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if len(batch):
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
                # the last component may go on in the next batch
                last = pc.index(held["component"], held["component"][-1]).as_py()
                if last:
                    yield summed(held.slice(0, last))
                    held = held.slice(last)
        if held is not None:
            yield summed(held)

    return run


def forest_sums(parents: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree sums of the rows of ``values``; ``parents`` are places, -1 for tops.

    All components are split at the same time, each at its centroid."""
    parents, weights, sums = parents.copy(), weights.copy(), np.zeros_like(values)
    rest = np.arange(len(parents))
    tops = _tops(parents, rest)
    while len(rest):
        heavy = rest[2 * weights[rest] > weights[tops[rest]]]
        heavy = heavy[np.lexsort((weights[heavy], tops[heavy]))]
        centroids = heavy[np.unique(tops[heavy], return_index=True)[1]]
        taken = np.zeros(len(parents), bool)
        taken[centroids] = True
        rest = rest[~taken[rest]]
        hanging = rest[(parents[rest] >= 0) & taken[parents[rest]]]
        from_centroid = parents[hanging]
        parents[hanging] = -1
        tops = _tops(parents, rest)
        whole = np.zeros_like(values)
        np.add.at(whole, tops[rest], values[rest])
        gains = np.zeros_like(values)
        gains[centroids] = values[centroids]
        np.add.at(gains, from_centroid, whole[hanging])
        at, gain, cut = centroids, gains[centroids], weights[centroids]
        sums[at] += gain
        while len(at):
            inner = parents[at] >= 0
            at, gain, cut = parents[at[inner]], gain[inner], cut[inner]
            sums[at] += gain
            weights[at] -= cut
    return sums


def _tops(parents: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The top of the component of each place in ``rest``."""
    tops = np.arange(len(parents))
    tops[rest] = np.where(parents[rest] < 0, rest, parents[rest])
    while True:
        further = tops[tops[rest]]
        if np.array_equal(further, tops[rest]):
            return tops
        tops[rest] = further

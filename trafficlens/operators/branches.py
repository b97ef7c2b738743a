"""The lower branches of a decision tree, each grown by the task that has its rows.

MLlib counts every bin of every node in every partition and shuffles all these
counts.  That suits the few upper nodes, but below them a tree has thousands of
nodes with few rows each.  Here the rows of an upper leaf are brought together
instead, and its branch is finished there by MLlib's rules: the same candidate
splits, Gini gains, order of categories and ties.  The result is an MLlib model.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame

from trafficlens.session import new_run_dir

# A node as MLlib stores it; children are numbers of nodes, -1 in a leaf.
NODE = ("id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, leftChild int, "
        "rightChild int, split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>")
_NO_SPLIT = (-1, [], -1)


def candidate_thresholds(values: np.ndarray, most: int) -> np.ndarray:
    """Midpoints between neighbouring values, or ``most`` of them that part the rows evenly."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) <= most:
        return middles
    stride, target, chosen = len(values) / (most + 1), len(values) / (most + 1), []
    reached = np.cumsum(counts).tolist()
    for i in range(1, len(reached)):
        if abs(reached[i - 1] - target) < abs(reached[i] - target):
            chosen.append(i - 1)
            target += stride
    return middles[chosen]


def gini(counts: np.ndarray) -> np.ndarray:
    """Impurity of class counts in the last axis; 0 without rows."""
    total = counts.sum(-1)
    impurity = np.ones(total.shape)
    for k in range(counts.shape[-1]):
        share = counts[..., k] / np.maximum(total, 1)
        impurity -= share * share
    return np.where(total > 0, impurity, 0.0)


class BranchGrower:
    """Grows branches over binned features; ``categories`` has the number of values of each nominal one, by its place."""

    def __init__(self, thresholds: Mapping[int, np.ndarray], categories: Mapping[int, int], classes: int, max_bins: int, min_instances: int):
        self.thresholds, self.categories, self.classes = thresholds, categories, classes
        self.features, self.bins, self.min_instances = len(thresholds) + len(categories), max_bins, min_instances

    def binned(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Rows of bin numbers for columns of values."""
        return np.stack([(np.searchsorted(self.thresholds[f], c) if f in self.thresholds else c).astype(np.int16)
                         for f, c in enumerate(columns)], axis=1)

    def best_split(self, rows: np.ndarray, labels: np.ndarray, total: np.ndarray) -> tuple[float, tuple, np.ndarray]:
        """Gain, description and left side (by row) of the best split; a gain of 0 or less means none."""
        shape = (self.features, self.bins, self.classes)
        counts = np.zeros(math.prod(shape))
        for start in range(0, len(rows), 100_000):
            part = slice(start, start + 100_000)
            cells = (np.arange(self.features) * self.bins + rows[part]) * self.classes + labels[part, None]
            counts += np.bincount(cells.ravel(), minlength=len(counts))
        counts = counts.reshape(shape)
        order = {}
        for f, n in self.categories.items():
            some = counts[f, :n].sum(-1) > 0
            order[f] = np.argsort(np.where(some, gini(counts[f, :n]) if self.classes > 2 else counts[f, :n, 1], np.inf), kind="stable")
            counts[f, :n] = counts[f, order[f]]
        left = counts.cumsum(1)
        right = total - left
        n_left, n_right, n = left.sum(-1), right.sum(-1), total.sum()
        gains = gini(total) - n_left / n * gini(left) - n_right / n * gini(right)
        gains[np.minimum(n_left, n_right) < max(self.min_instances, 1)] = -np.inf
        f, at = divmod(int(gains.argmax()), self.bins)
        if f in self.thresholds:
            return gains[f, at], (f, self.thresholds[f][at:at + 1].tolist(), -1), rows[:, f] <= at
        chosen = order[f][:at + 1]
        return gains[f, at], (f, [float(c) for c in chosen], self.categories[f]), np.isin(rows[:, f], chosen)

    def grow(self, rows: np.ndarray, labels: np.ndarray, depth: int) -> list[tuple]:
        """Nodes of a branch of at most ``depth`` levels below its root, in the form of NODE; parents come before their children."""
        nodes: list[tuple] = [()]
        open_nodes = [(0, np.arange(len(rows)), depth)]
        while open_nodes:
            number, members, levels = open_nodes.pop()
            total = np.bincount(labels[members], minlength=self.classes).astype(float)
            about = (number, float(total.argmax()), float(gini(total)), total.tolist(), len(members))
            gain = 0.0
            if levels and len(members) >= 2 * self.min_instances and total.max() < len(members):
                gain, split, is_left = self.best_split(rows[members], labels[members], total)
            if gain <= 0:
                nodes[number] = (*about, -1.0, -1, -1, _NO_SPLIT)
                continue
            nodes[number] = (*about, float(gain), len(nodes), len(nodes) + 1, split)
            open_nodes += [(len(nodes), members[is_left], levels - 1), (len(nodes) + 1, members[~is_left], levels - 1)]
            nodes += [(), ()]
        return nodes


def joined(upper: Sequence[tuple], branches: Mapping[int, Sequence[tuple]]) -> list[tuple]:
    """One tree out of the upper nodes and the branches that replace some of its leaves, by the leaf's number.

    Sibling leaves with the same prediction become one leaf, as in MLlib.
    """
    nodes = list(upper)
    for leaf, branch in branches.items():
        shift = len(nodes) - 1  # the branch's root takes the leaf's place
        moved = [(*n[:6], *(c + shift if c > 0 else c for c in n[6:8]), n[8]) for n in branch]
        nodes[leaf] = moved[0]
        nodes += moved[1:]
    for i in reversed(range(len(nodes))):
        n = nodes[i]
        if n[6] > 0 and all(nodes[c][6] < 0 for c in n[6:8]) and nodes[n[6]][1] == nodes[n[7]][1]:
            nodes[i] = (*n[:5], -1.0, -1, -1, _NO_SPLIT)
    kept, reached = [0], 0
    while reached < len(kept):
        kept += [c for c in nodes[kept[reached]][6:8] if c > 0]
        reached += 1
    place = {old: new for new, old in enumerate(kept)} | {-1: -1}
    return [(place[i], *nodes[i][1:6], *(place[c] for c in nodes[i][6:8]), nodes[i][8]) for i in kept]


def finish_tree(upper: PipelineModel, rows: DataFrame, columns: Sequence[str], categories: Mapping[str, int], label: str,
                max_depth: int, seed: int) -> DecisionTreeClassificationModel:
    """The tree that ends the pipeline ``upper``, grown on to ``max_depth`` with the rows that it was fitted on.

    ``columns`` are its features in order, ``categories`` the number of values of the nominal ones.
    """
    spark, tree = rows.sparkSession, upper.stages[-1]
    path = f"{new_run_dir(spark, 'tree')}/tree"
    tree.set(tree.maxDepth, max_depth)
    tree.write().save(path)
    nodes = [(*n[:8], tuple(n[8])) for n in spark.read.schema(NODE).parquet(f"{path}/data").orderBy("id").collect()]
    depth = {0: 0}
    for n in nodes:
        depth |= {c: depth[n[0]] + 1 for c in n[6:8] if c > 0}
    leaves = [n[0] for n in nodes if n[6] < 0]

    count = int(sum(nodes[0][3]))
    bins, enough = min(tree.getMaxBins(), count), max(tree.getMaxBins() ** 2, 10_000)
    numbers = [c for c in columns if categories.get(c, 0) < 2]
    some = rows.select(*numbers)  # candidate splits come from as many rows as in MLlib
    some = (some if count <= enough else some.sample(enough / count, seed)).toPandas()
    grower = BranchGrower({columns.index(c): candidate_thresholds(some[c].to_numpy(), bins - 1) for c in numbers},
                          {i: categories[c] for i, c in enumerate(columns) if c not in numbers}, tree.numClasses, bins, tree.getMinInstancesPerNode())

    def grow(branch: pd.DataFrame) -> pd.DataFrame:
        leaf = leaves[int(branch["_leaf"].iloc[0])]
        found = grower.grow(grower.binned([branch[c].to_numpy() for c in columns]), branch[label].to_numpy().astype(np.int64), max_depth - depth[leaf])
        names = ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild"]
        table = pd.DataFrame([n[:8] for n in found], columns=names)
        return table.assign(feature=[n[8][0] for n in found], left=[n[8][1] for n in found], categories=[n[8][2] for n in found], leaf=leaf)

    tree.set(tree.leafCol, "_leaf")
    placed = upper.transform(rows).select("_leaf", label, *columns)
    schema = NODE[:NODE.index(", split")] + ", feature int, left array<double>, categories int, leaf int"
    grown = placed.repartition(2 * spark.sparkContext.defaultParallelism, "_leaf").groupBy("_leaf").applyInPandas(grow, schema)
    branches: dict[int, list[tuple]] = {}
    for n in sorted(grown.collect(), key=lambda n: (n.leaf, n.id)):
        branches.setdefault(n.leaf, []).append((*n[:8], (n.feature, n.left, n.categories)))
    spark.createDataFrame(joined(nodes, branches), NODE).write.mode("overwrite").parquet(f"{path}/data")
    return DecisionTreeClassificationModel.load(path)

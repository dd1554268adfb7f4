"""The random-forest price model, grown from histograms that Spark adds up.

Trees see the unscaled features. Every feature is considered at every split
(the bagged-trees default of the original model). How often a tree draws a row
follows from the seed, the tree and the row's rank alone, so a fixed seed gives
the same forest on every run, however the rows are spread over tasks.

All trees grow by one level per pass over the rows. A task counts its rows by
tree, leaf and bin of each feature; the counts of a tree then meet in one group,
which picks the best split of every leaf. The rows are sorted once by their cell, that is
by the bins of all features. Rows of one cell share every leaf, so a tree adds up
the rows it draws from a cell and looks for the leaf once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.scrambling import mix
from landlens.operators.cleaning import FEATURES, LABEL
from landlens.sources import storage

#: Rows that are counted at a time; so few stay in a core's cache.
BLOCK_ROWS = 1 << 14
#: Rows of one partition of the sorted rows.
PARTITION_ROWS = 1 << 19
#: How often a tree draws a row, a Poisson number of mean 1, for each value of 16 random bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 400
    trees_per_group: int = 100
    max_depth: int = 6
    min_leaf_rows: int = 10
    seed: int = 42
    max_bins: int = 64
    min_partitions: int = 8


DEFAULT_FOREST = ForestParams()


@dataclass(frozen=True)
class Tree:
    """A tree as its leaves: each takes the rows whose features lie above ``above`` and up to ``upto``."""

    above: np.ndarray
    upto: np.ndarray
    values: np.ndarray
    depths: np.ndarray
    #: What the splits on each feature take off the squared error of the drawn rows.
    gains: np.ndarray

    @property
    def depth(self) -> int:
        return int(self.depths.max())

    @property
    def numNodes(self) -> int:
        return 2 * len(self.values) - 1

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.gains / (self.gains.sum() or 1.0))

    def predict(self, features: DenseVector) -> float:
        at = np.nan_to_num(features.toArray(), nan=np.inf, posinf=np.inf, neginf=-np.inf)
        return float(self.values[((self.above < at) & (at <= self.upto)).all(axis=1)][0])


@dataclass(frozen=True)
class TreeGroup:
    """Trees whose counts leave a task together."""

    trees: tuple[Tree, ...]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)


@dataclass(frozen=True)
class Forest:
    """Trees in groups; every tree counts alike."""

    groups: tuple[TreeGroup, ...]

    @cached_property
    def trees(self) -> list[Tree]:
        return [tree for group in self.groups for tree in group.trees]

    def importances(self) -> list[float]:
        """Each feature's mean share in what the splits of a tree gain, over the trees that have a split."""
        shares = [tree.featureImportances.toArray() for tree in self.trees if tree.numNodes > 1]
        return np.mean(shares, axis=0).tolist() if shares else [0.0] * len(FEATURES)


def _grouped(trees: list[Tree], size: int) -> Forest:
    return Forest(tuple(TreeGroup(tuple(trees[first:first + size])) for first in range(0, len(trees), size)))


def _bins(thresholds: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, one row per feature: the first whose threshold it does not exceed."""
    return np.stack([np.searchsorted(edges, column) for edges, column in zip(thresholds, columns)])


def _cells(bins: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``bins``, and which of them each column is."""
    codes, place = np.unique(np.ravel_multi_index(tuple(bins), sizes), return_inverse=True)
    return np.stack(np.unravel_index(codes, sizes)), place


def _leaf_bits(first: np.ndarray, last: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Per feature and bin, a bit for every leaf that takes it; a leaf takes the bins ``first`` to ``last``."""
    bit = np.uint64(1) << np.arange(len(first), dtype=np.uint64)
    return [(bit * ((first[:, f] <= at[:, None]) & (at[:, None] <= last[:, f]))).sum(axis=1, dtype=np.uint64) for f, at in enumerate(map(np.arange, sizes))]


def _leaves(bits: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
    """The leaf of every cell: the only one that takes all its bins."""
    found = bits[0][cells[0]]
    for table, at in zip(bits[1:], cells[1:]):
        found &= table[at]
    return (found.astype(float).view(np.int64) >> 52) - 1023  # the exponent of a power of two


@dataclass(frozen=True)
class _Grid:
    """The bins of the features, and the labels as whole numbers whose sums are exact."""

    thresholds: list[np.ndarray]
    lowest: float
    highest: float
    scale: float
    rows: int

    @property
    def sizes(self) -> list[int]:
        return [len(edges) + 1 for edges in self.thresholds]


def _grid(train: DataFrame, params: ForestParams) -> _Grid:
    """Bins between all values of a feature if there are few, else between its quantiles."""
    shares = [i / params.max_bins for i in range(1, params.max_bins)]
    found = train.agg(
        F.count(F.lit(1)).alias("n"), F.min("label").alias("lowest"), F.max("label").alias("highest"),
        *[F.percentile_approx(c, shares, 10_000).alias(c) for c in FEATURES], *[F.approx_count_distinct(c).alias(f"n_{c}") for c in FEATURES]).first()
    if not found.n:
        raise ValueError("the forest needs train rows")
    thresholds = []
    for c in FEATURES:
        edges = np.unique(found[c])
        if found[f"n_{c}"] <= 2 * params.max_bins:
            values = np.sort([row[0] for row in train.select(c).distinct().limit(params.max_bins + 1).collect()])
            edges = (values[1:] + values[:-1]) / 2 if len(values) <= params.max_bins else edges
        thresholds.append(edges)
    most = 2 * found.n * max(found.highest - found.lowest, 1e-9)
    return _Grid(thresholds, found.lowest, found.highest, 2.0 ** (52 - math.ceil(math.log2(most))), found.n)


def _by_cell(train: DataFrame, grid: _Grid, params: ForestParams) -> DataFrame:
    """The rows as scrambled rank, cell and whole label, sorted by cell; a cell with many rows is spread over partitions."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            cells = np.ravel_multi_index(tuple(_bins(grid.thresholds, [rows[c].to_numpy(zero_copy_only=False) for c in FEATURES])), grid.sizes)
            ranks = mix(rows["split_rank"].to_numpy().astype(np.uint64)).view(np.int64)
            labels = np.rint((rows["label"].to_numpy() - grid.lowest) * grid.scale)
            yield pa.RecordBatch.from_arrays([pa.array(ranks), pa.array(cells), pa.array(labels)], ["rank", "cell", "label"])

    partitions = max(params.min_partitions, grid.rows // PARTITION_ROWS)
    rows = train.mapInArrow(placed, "rank long, cell long, label double").repartitionByRange(partitions, "cell", "rank")
    return storage.write_table(rows.sortWithinPartitions("cell"), "forest-rows")


def _counted(grid: _Grid, leaves: list[np.ndarray], params: ForestParams) -> Callable:
    """Per tree, the drawn rows and the sum of their labels by leaf, feature and bin."""
    sizes, width = grid.sizes, max(grid.sizes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("rank", pa.int64()), ("cell", pa.int64()), ("label", pa.float64())]))
        blocks, cells = [], []
        for first in range(0, len(rows), BLOCK_ROWS):
            ranks, at, labels = (column.to_numpy() for column in rows.slice(first, BLOCK_ROWS).columns)
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            blocks.append((ranks.view(np.uint64), labels, starts))
            cells.append(at[starts])
        if not blocks:
            return
        bins = np.stack(np.unravel_index(np.concatenate(cells), sizes))
        for first in range(0, params.num_trees, params.trees_per_group):
            trees, held = range(first, min(first + params.trees_per_group, params.num_trees)), []
            for random in range(trees[0] // 4, trees[-1] // 4 + 1):  # one random number serves four trees
                together = range(max(4 * random, trees[0]), min(4 * random + 4, trees[-1] + 1))
                sums = _drawn(blocks, params.seed * 1_000_003 + random, [tree % 4 for tree in together])
                for tree, weights in zip(together, sums):
                    start = _leaves(_leaf_bits(*_ranges(leaves[tree]), sizes), bins) * width
                    counts = [[np.bincount(start + at, side, len(leaves[tree]) * width) for at in bins] for side in weights]
                    held.append(np.array(counts).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(trees, pa.int32()), pa.array(held, pa.binary())], ["tree", "held"])

    return counted


def _drawn(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], seed: int, parts: list[int]) -> np.ndarray:
    """For each of the trees that use these parts of a random number, the drawn rows and the sum of their labels by cell."""
    sums, first = np.empty((len(parts), 2, sum(len(starts) for _, _, starts in blocks))), 0
    for ranks, labels, starts in blocks:
        random, last = mix(ranks + np.uint64(seed)).view(np.uint16).reshape(-1, 4), first + len(starts)
        for found, part in zip(sums, parts):
            drawn = DRAWS.take(random[:, part])
            found[0, first:last] = np.add.reduceat(drawn, starts)
            found[1, first:last] = np.add.reduceat(drawn * labels, starts)
        first = last
    return sums


def _ranges(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last bins of leaves, which are rows of first bins, last bins, value and depth."""
    return leaves[:, :len(FEATURES)], leaves[:, len(FEATURES):2 * len(FEATURES)]


def _split(grid: _Grid, leaves: list[np.ndarray], params: ForestParams) -> Callable:
    """The leaves of a tree after each is split where that takes most off the squared error."""
    n_features, width = len(FEATURES), max(grid.sizes)

    def split(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        held = sum(np.frombuffer(part.as_py()) for part in group["held"]).reshape(2, n_features, len(leaves[tree]), width)
        (n, total), gains, grown = held.cumsum(axis=3).transpose(0, 2, 1, 3), np.zeros(n_features), []
        all_n, all_total = n[:, :, -1:], total[:, :, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            before = all_total**2 / all_n
            gain = total**2 / n + (all_total - total)**2 / (all_n - n) - before
            allowed = (n >= params.min_leaf_rows) & (all_n - n >= params.min_leaf_rows) & (gain > 1e-12 * before)
        gain = np.where(allowed, gain, 0).reshape(len(n), -1)
        for at, (leaf, best) in enumerate(zip(leaves[tree], gain.argmax(axis=1))):
            f, last = divmod(int(best), width)
            counts, sums = n[at, f], total[at, f]
            if gain[at, best] > 0:
                gains[f] += gain[at, best] / grid.scale**2
                left, right = leaf.copy(), leaf.copy()
                left[n_features + f], right[f] = last, last + 1
                left[-2], right[-2] = sums[last] / counts[last], (sums[-1] - sums[last]) / (counts[-1] - counts[last])
                left[-1] = right[-1] = leaf[-1] + 1
                grown += [left, right]
            else:
                leaf = leaf.copy()
                leaf[-2] = sums[-1] / max(counts[-1], 1)
                grown.append(leaf)
        return pa.table({"tree": pa.array([tree], pa.int32()), "leaves": [np.stack(grown).tobytes()], "gains": [gains.tobytes()]})

    return split


def fit_forest(split: DataFrame, params: ForestParams = DEFAULT_FOREST) -> Forest:
    """Fit on the 'train' rows of a split table."""
    train = split.where(F.col("split") == "train").select(
        F.col("split_rank").cast("long").alias("split_rank"), *[F.col(c).cast("double").alias(c) for c in FEATURES], F.col(LABEL).cast("double").alias("label"))
    if train.rdd.getNumPartitions() < params.min_partitions:
        train = train.repartition(params.min_partitions, "split_rank")
    grid = _grid(train, params)
    rows = _by_cell(train, grid, params)
    whole = np.array([[0.0] * len(FEATURES) + [size - 1.0 for size in grid.sizes] + [0.0, 0.0]])
    leaves, gains = [whole] * params.num_trees, np.zeros((params.num_trees, len(FEATURES)))
    for _ in range(params.max_depth):
        held = rows.mapInArrow(_counted(grid, leaves, params), "tree int, held binary")
        for row in held.groupBy("tree").applyInArrow(_split(grid, leaves, params), "tree int, leaves binary, gains binary").collect():
            leaves[row.tree] = np.frombuffer(row.leaves).reshape(-1, whole.shape[1])
            gains[row.tree] += np.frombuffer(row.gains)
    edges = [np.concatenate([[-np.inf], column, [np.inf]]) for column in grid.thresholds]
    trees = []
    for grown, gain in zip(leaves, gains):
        first, last = (side.astype(int) for side in _ranges(grown))
        above, upto = (np.stack([edges[f][side[:, f]] for f in range(len(FEATURES))], axis=1) for side in (first, last + 1))
        values = np.clip(grown[:, -2] / grid.scale + grid.lowest, grid.lowest, grid.highest)
        trees.append(Tree(above, upto, values, grown[:, -1], gain))
    return _grouped(trees, params.trees_per_group)


def _price(model: Forest) -> Callable:
    """The mean of the trees for columns of feature values; equal rows of a batch are priced once."""
    above, upto = (np.concatenate([getattr(tree, side) for tree in model.trees]) for side in ("above", "upto"))
    thresholds = [np.unique(column[np.isfinite(column)]) for column in above.T]
    sizes = [len(edges) + 1 for edges in thresholds]
    tables = []
    for tree in model.trees:
        first = np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(thresholds, tree.above.T)], axis=1)
        last = np.stack([np.searchsorted(edges, column) for edges, column in zip(thresholds, tree.upto.T)], axis=1)
        tables.append((_leaf_bits(first, last, sizes), tree.values))

    def price(*columns: pd.Series) -> pd.Series:
        cells, place = _cells(_bins(thresholds, [column.to_numpy(float, na_value=np.nan) for column in columns]), sizes)
        total = np.zeros(cells.shape[1])
        for bits, values in tables:
            total += values[_leaves(bits, cells)]
        return pd.Series(total[place] / len(tables))

    return price


def forest_unit_price(df: DataFrame, model: Forest, output: str = "pred_unit", columns=FEATURES) -> DataFrame:
    """Append the forest's unit price (mean of the trees) to every row."""
    return df.withColumn(output, F.pandas_udf(_price(model), "double")(*[F.col(c).cast("double") for c in columns]))


def forest_score(split: DataFrame, model: Forest) -> DataFrame:
    test = split.where(F.col("split") == "test").select("split_rank", *FEATURES)
    return forest_unit_price(test, model).select("split_rank", "pred_unit")


def save_forest(model: Forest, path: str) -> None:
    """Write one row per tree."""
    parts = ("above", "upto", "values", "depths", "gains")
    rows = [(number, *[getattr(tree, part).ravel().tolist() for part in parts]) for number, tree in enumerate(model.trees)]
    schema = "tree int, " + ", ".join(f"`{part}` array<double>" for part in parts)
    SparkSession.active().createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def load_forest(path: str, params: ForestParams = DEFAULT_FOREST) -> Forest:
    trees = []
    for row in SparkSession.active().read.parquet(path).orderBy("tree").collect():
        above, upto = (np.array(row[side]).reshape(-1, len(FEATURES)) for side in ("above", "upto"))
        trees.append(Tree(above, upto, np.array(row["values"]), np.array(row["depths"]), np.array(row["gains"])))
    return _grouped(trees, params.trees_per_group)

"""The training job: clean, split, fit both models, evaluate and store.

Everything the job produces is written below one model-store folder whose
name is a fingerprint of the input files (path, size, modification time), of
the job parameters and of the models' version. A second run over unchanged input finds the folder and
reuses it instead of refitting; changed input gets a new folder. Each part
(split, linear model, forest, results) is written once and marked complete
with a ``_DONE`` table, so a run that died half-way resumes where it stopped.

Linear results never trigger the forest: it is fitted only when asked for.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from landlens.operators import cleaning, evaluation, forest, linear, market, ranking
from landlens.sources import storage, tables

STORE_FOLDER = "landlens-models"


@dataclass(frozen=True)
class TrainingParams:
    rules: cleaning.ListingRules = cleaning.DEFAULT_RULES
    test_ratio: float = 0.2
    split_seed: str = "42:"
    epochs: int = linear.EPOCHS
    learning_rate: float = linear.LEARNING_RATE
    forest: forest.ForestParams = field(default_factory=lambda: forest.DEFAULT_FOREST)

    def digest(self) -> str:
        return hashlib.sha256(json.dumps(asdict(self), sort_keys=True, default=str).encode()).hexdigest()[:16]


DEFAULT_PARAMS = TrainingParams()


#: Part of the store's name. Raise it when the definition of a stored model or table changes.
MODEL_VERSION = "v4"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Order-free digest of the input files' paths, sizes and modification times.

    Listed with the binary-file source, reading no file contents; the
    combination is a sum of per-file hashes, so no file list is collected.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h"),
    ).first()
    return hashlib.sha256(f"{row['n']}:{row['h']}".encode()).hexdigest()[:16]


_DONE_PATHS: set[str] = set()


def _exists(spark: SparkSession, path: str) -> bool:
    """True once the part below ``path`` was completely written (its marker exists)."""
    if path in _DONE_PATHS:
        return True
    try:
        spark.read.parquet(path + "/_DONE").limit(1).collect()
    except AnalysisException:
        return False
    _DONE_PATHS.add(path)
    return True


def _mark_done(spark: SparkSession, path: str) -> None:
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(path + "/_DONE")


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table below ``path``; it is built and written there unless that was completed before."""
    if not _exists(spark, path):
        build().write.mode("overwrite").parquet(path + "/data")
        _mark_done(spark, path)
    return spark.read.parquet(path + "/data")


class ModelStore:
    """Stored outputs of one training run over one input."""

    def __init__(self, spark: SparkSession, listings: DataFrame, input_paths: list[str],
                 params: TrainingParams = DEFAULT_PARAMS, root: str | None = None):
        self.spark = spark
        self.listings = listings
        self.params = params
        storage.ensure_checkpoint_dir(spark)
        root = root or f"{storage.shared_dir(spark)}/{STORE_FOLDER}"
        self.fingerprint = "-".join((input_fingerprint(spark, input_paths), params.digest(), MODEL_VERSION))
        self.path = f"{root.rstrip('/')}/{self.fingerprint}"
        self._linear = None
        self._forest = None
        self.refitted: list[str] = []

    # -- clean rows with their split ------------------------------------------
    def split(self, test_ratio: float | None = None, first: int | None = None) -> DataFrame:
        """Clean listings with split_rank and split; with ``first``, only the rows of the first ranks.

        Ranks don't depend on the test ratio, so any other ratio reads the same stored rows.
        """
        path = self.path + "/clean_split"
        if not _exists(self.spark, path):
            ranking.write_ranked(self.clean(), path, self.params.split_seed)
            _mark_done(self.spark, path)
            self.refitted.append("clean_split")
        ranked = ranking.read_ranked(self.spark, path, "split_rank", first)
        return ranking.with_split(ranked, self.params.test_ratio if test_ratio is None else test_ratio)

    def clean(self) -> DataFrame:
        """The clean listings, stored by a single pass over the raw rows; needs no split."""
        def build() -> DataFrame:
            ranged = cleaning.ranged_listings(self.listings, self.params.rules)
            return cleaning.require_min_rows(cleaning.trim_quantiles(ranged, self.trim_bounds()), self.params.rules.min_rows)

        return stored_once(self.spark, self.path + "/clean", build)

    def _pair(self, name: str, build: Callable[[], tuple[float, float]]) -> tuple[float, float]:
        row = stored_once(self.spark, f"{self.path}/{name}", lambda: self.spark.createDataFrame([build()], "a double, b double").coalesce(1)).first()
        return row["a"], row["b"]

    def trim_bounds(self) -> tuple[float, float]:
        """The exact unit-price bounds of the cleaning's trim, stored once."""
        return self._pair("trim_bounds", lambda: cleaning.trim_bounds(cleaning.ranged_listings(self.listings, self.params.rules), self.params.rules))

    def chart_cutoffs(self) -> tuple[float, float]:
        """The 98th percentiles of area and unit price of the clean rows, stored once."""
        return self._pair("chart_cutoffs", lambda: cleaning.chart_cutoffs(self.clean()))

    # -- linear model ----------------------------------------------------------
    def linear(self) -> linear.LinearModel:
        if self._linear is None:
            path = self.path + "/linear"
            if not _exists(self.spark, path):
                model = linear.fit_linear(self.split(), self.params.epochs, self.params.learning_rate)
                linear.save_linear(self.spark, model, path)
                _mark_done(self.spark, path)
                self.refitted.append("linear")
                self._linear = model  # doubles round-trip through Parquet unchanged
            else:
                self._linear = linear.load_linear(self.spark, path)
        return self._linear

    # -- forest ------------------------------------------------------------------
    def forest(self):
        if self._forest is None:
            path = self.path + "/forest"
            if not _exists(self.spark, path):
                model = forest.fit_forest(self.split(), self.params.forest)
                forest.save_forest(model, path + "/model")
                _mark_done(self.spark, path)
                self.refitted.append("forest")
                self._forest = model  # a reloaded model predicts the same values
            else:
                self._forest = forest.load_forest(path + "/model", self.params.forest)
        return self._forest

    # -- scores and results --------------------------------------------------------
    def _test_rows(self, first: int | None = None) -> DataFrame:
        """Test rows with their actual and linear unit prices (a map, no join)."""
        lin = self.linear()
        test = self.split(first=first).where(F.col("split") == "test")
        return test.select(
            "split_rank", "listing_id", "district", "area_m2", *[c for c in cleaning.FEATURES if c != "area_m2"],
            F.col(cleaning.LABEL).alias("actual_unit"), lin.unit_price().alias("linear_unit"),
        )

    def holdout(self) -> DataFrame:
        """Test rows with both models' unit prices, scored once and stored.

        The forest scores the same rows the linear model does, row by row, so
        the two predictions are lined up without a join.
        """
        path = self.path + "/holdout"
        if not _exists(self.spark, path):
            scored = forest.forest_unit_price(self._test_rows(), self.forest(), "random_forest_unit")
            scored.drop(*[c for c in cleaning.FEATURES if c != "area_m2"]) \
                .write.mode("overwrite").parquet(path + "/data")
            _mark_done(self.spark, path)
        return self.spark.read.parquet(path + "/data")

    def forest_scores(self) -> DataFrame:
        """Forest unit price of every test row, as stored with the holdout."""
        return self.holdout().select("split_rank", F.col("random_forest_unit").alias("pred_unit"))

    def aligned(self, with_forest: bool = True, first: int | None = None) -> DataFrame:
        """Test rows with actual and predicted unit prices (linear, and the forest if asked).

        ``first`` leaves out linear rows beyond so many ranks before they are read.
        """
        if with_forest:
            return self.holdout()
        return self._test_rows(first).drop(*[c for c in cleaning.FEATURES if c != "area_m2"])

    def margins(self) -> DataFrame:
        """Both models' price margins per district, stored once."""
        return stored_once(self.spark, self.path + "/margins", lambda: market.price_margins(self.holdout()))

    def results(self) -> DataFrame:
        """Both models' result rows, stored with the best-model choice."""
        path = self.path + "/results"
        if not _exists(self.spark, path):
            res = evaluation.model_results(evaluation.evaluate_holdout(self.aligned()))
            res.coalesce(1).write.mode("overwrite").parquet(path + "/model_results")
            best = evaluation.best_model(self.spark.read.parquet(path + "/model_results"))
            best.coalesce(1).write.mode("overwrite").parquet(path + "/best_model")
            _mark_done(self.spark, path)
        order = F.array_position(F.array(*[F.lit(m) for m in evaluation.MODEL_ORDER]), F.col("model"))
        return self.spark.read.parquet(path + "/model_results").orderBy(order)

    def train_all(self) -> DataFrame:
        """Run (or reuse) every part of the training job; returns the result rows."""
        self.split()
        self.linear()
        self.forest()
        return self.results()


_STORES: dict[tuple, ModelStore] = {}


def model_store(spark: SparkSession, data_dir: str, params: TrainingParams = DEFAULT_PARAMS,
                root: str | None = None) -> ModelStore:
    """The model store for the listings table of a data folder (one per session and input)."""
    path = tables.table_path(data_dir, "listings")
    store = ModelStore(spark, tables.load_listings(spark, data_dir), [path], params, root)
    key = (id(spark), store.path)
    if key not in _STORES:
        _STORES[key] = store
    return _STORES[key]

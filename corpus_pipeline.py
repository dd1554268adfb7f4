"""Prepare the documents table for training: filter, deduplicate, clean and pack it.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
before the next stage reads it. All stages but the last keep the columns of
``docs``. Null and empty texts pass every filter and are packed as empty documents;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm import decontamination, neardup, packing, private, toxicity
from landlens.llm.screens import bound_batches
from landlens.sources import storage, tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labelled documents."""
    bound_batches(spark)
    model = toxicity.fit_on_labels(docs, tables.read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal or similar texts.

    Rows are told apart by a key of their own, so documents without a doc_id stay
    and only one of several rows with the same doc_id and text does.
    """
    keyed = storage.write_table(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    classed = neardup.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    dropped = classed.where(~F.col("is_kept")).select(F.col("doc_id").alias("_row"))
    return keyed.join(storage.small_table(dropped, 1_000_000), "_row", "left_anti").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the words of benchmark passages out of the texts that hold them."""
    bound_batches(spark)
    return _counted_anew(decontamination.remove_benchmark_text(docs, tables.read_table(spark, sf_dir, "benchmark")), docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _counted_anew(private.redact(private.find_private_spans(docs, private.accepted_codes(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place the pieces in sequences of equal length."""
    bound_batches(spark)
    return packing.pack(packing.tokenize(docs, packing.tokenizer_path()))


def _counted_anew(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` of the changed text if there is such a column."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark_text),
    ("private-data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.write_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
written as Parquet and read again before the next one; the last returns pieces
of packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.contamination import drop_contaminated
from barwise.llm.packing import pack, tokenizer_path
from barwise.llm.secrets import redact_secrets
from barwise.llm.simhash import drop_near_duplicates
from barwise.llm.text import table
from barwise.llm.toxicity import learn_examples, toxicity_of, training_labels
from barwise.session import fresh_dir

# Texts travel to Python in batches of this size; a task holds each batch several times over.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Callable) -> Callable:
    """A stage whose tasks hold few texts at once. The session keeps the setting, as the stage runs when it is written."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are not mostly toxic."""
    examples = learn_examples(docs, training_labels(table(spark, data_dir, "labels")))
    return docs.filter(toxicity_of("text", examples)["score"] < 0.5)


@in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@in_small_batches
def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


@in_small_batches
def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of sequences of 4096 tokens."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the whole ``documents`` table through all stages."""
    docs, folder = table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

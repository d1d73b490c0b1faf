"""From raw documents to a training mix in token files.

Each stage takes the documents that the one before it kept, and every stage
but the last returns documents with the same columns. Stages are joined by
written tables, so a lost executor costs the tasks it ran and no earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.checkpoints import cut_lineage, scratch_path
from ridelens.llm import jobs
from ridelens.llm.decontamination import find_leaks
from ridelens.llm.near_duplicates import near_duplicates
from ridelens.llm.quality import score_quality


#: Benchmark items of fewer words do not drop documents.
LEAST_ITEM_WORDS = 5


def _without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is not among the ids ``dropped``, those without one included.

    The ids are hashed on their side of the shuffle, so that no text is sorted.
    """
    dropped = dropped.select(F.col("doc_id").alias("dropped")).distinct().hint("shuffle_hash")
    return docs.join(dropped, F.col(key) == F.col("dropped"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    scores = score_quality(docs, jobs.read_labels(spark, sf_dir))
    return _without(docs, scores.where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat both id and text.

    Rows go by a hash of id and text, as ids may be missing or stand on several texts.
    """
    row = F.xxhash64("doc_id", "text")
    keyed = docs.withColumn("__row", row)
    classes = cut_lineage(near_duplicates(docs.select(row.alias("doc_id"), "text")))
    others = classes.where("doc_id <> class_id").select("doc_id")
    repeated = cut_lineage(classes.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1"))
    kept = _without(keyed, others.unionByName(repeated.select("doc_id")), "__row")
    if not repeated.isEmpty():
        again = keyed.join(repeated.select(F.col("doc_id").alias("__row")), "__row", "left_semi")
        kept = kept.unionByName(again.dropDuplicates(["__row"]).select(*keyed.columns))
    return kept.drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items. Items of a few words stand in many by chance and drop none."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, leaks.where(F.col("words") >= LEAST_ITEM_WORDS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for; a document taken twice is there twice."""
    return jobs.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids and list its documents as read back from the files."""
    return jobs.token_files_of(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's result."""
    docs = jobs.read_documents(spark, sf_dir)
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

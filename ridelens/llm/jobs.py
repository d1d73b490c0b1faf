"""Each operator over the tables of a data folder, with production parameters.

A job takes the session and the folder that holds ``documents.parquet`` and
its companions, and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.checkpoints import scratch_path
from ridelens.llm.byte_pairs import decode_ids, encode_texts
from ridelens.llm.decontamination import find_leaks
from ridelens.llm.mixing import mix_sources, take_mix
from ridelens.llm.near_duplicates import near_duplicates
from ridelens.llm.quality import score_quality
from ridelens.llm.repeated_passages import remove_repeated
from ridelens.llm.sharding import assign_shards
from ridelens.llm.token_counts import count_tokens
from ridelens.llm.token_files import read_token_files, write_token_files
from ridelens.llm.toxicity import score_toxicity
from ridelens.llm.whitening import fit_whitening


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_of(documents: DataFrame) -> DataFrame:
    """Write documents as token ids in Arrow files, and list them as read back."""
    folder = scratch_path(documents.sparkSession, "token-files")
    shards = write_token_files(documents, _tokenizer("word_bpe_49k.json"), folder, end_id=2)
    return read_token_files(shards, folder)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, ready for training."""
    return token_files_of(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens, for context limits and training budgets."""
    return count_tokens(read_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of 64 training shards by its id."""
    return assign_shards(read_documents(spark, data_dir).select("doc_id"), "doc_id",
                         [f"shard-{i:02d}" for i in range(64)])


def count_words(text: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, over the sources in code-point order, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, (5, 2, 1)))
    return (documents.select("source").distinct()
            .select("source", F.element_at(weights, (place % 3 + 1).cast("int")).alias("weight")))


#: The mix is half as large again as all documents, and no source more than twice its size.
MIX = {"share": 1.5, "most": 2.0}


def mixed(documents: DataFrame) -> DataFrame:
    """The documents of the training mix, each as often as it is taken."""
    return take_mix(documents, source_weights(documents), count_words(), **MIX)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide how often a training mix takes each document."""
    documents = read_documents(spark, data_dir)
    return (mix_sources(documents, source_weights(documents), count_words(), **MIX)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by the labelled ones."""
    return score_quality(read_documents(spark, data_dir), read_labels(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share most of their five-word shingles."""
    return near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents what 200-byte strings repeat anywhere in the corpus."""
    return remove_repeated(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents hold, re-parameterised ones included."""
    return find_leaks(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity by a grammar learned from the labelled ones."""
    return score_toxicity(read_documents(spark, data_dir), read_labels(spark, data_dir))


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as byte-level token ids, decode them again, and return digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_documents(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all embeddings on their 16 main components, each with variance 1."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = fit_whitening(vectors, "embedding", steps=64, most=16)
    shares = F.array(*map(F.lit, found.explained.tolist())).cast("array<double>")
    return (found.apply(vectors, "vec_id", "embedding")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
                    F.col("deviation").cast("long"), "whitened",
                    F.element_at(shares, F.col("place") + 1).alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))

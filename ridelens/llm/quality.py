"""Text quality scored by an additive model over plain statistics of the text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import scratch_path
from ridelens.llm.additive_model import AdditiveModel, fit
from ridelens.llm.texts import text_pieces, utf8

#: Classes of bytes whose shares are features; bytes above 127 are parts of
#: letters outside ASCII for the most part.
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" ",
    "line_end": b"\n",
    "sentence": b".,;:?'\"-()",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "outside_ascii": bytes(range(128, 256)),
}

FEATURES = [f"{name}_share" for name in BYTE_CLASSES] + [
    "log_bytes", "mean_word", "distinct_words", "commonest_word", "repeated_next", "repeated_lines",
    "short_words", "long_words", "capital_words", "symbol_words", "words_per_sentence", "distinct_pairs",
]

_CLASS_OF = np.full(256, len(BYTE_CLASSES), np.uint8)
for _place, _bytes in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF[np.frombuffer(_bytes, np.uint8)] = _place

_SENTENCE_END = re.compile(r"[.!?](?:\s|$)")


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; all zero for an empty one."""
    data, bounds = utf8(texts)
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), len(FEATURES)), np.float32)
    classes = _CLASS_OF[data]
    owners = np.repeat(np.arange(len(sizes)), sizes)
    width = len(BYTE_CLASSES) + 1
    counts = np.bincount(owners * width + classes, minlength=len(sizes) * width).reshape(-1, width)
    out[:, :width - 1] = counts[:, :-1] / np.maximum(sizes, 1)[:, None]
    for row, text in enumerate(texts.to_pylist()):
        words = text.split() if text else []
        if not words:
            continue
        n, counts = len(words), Counter(words)
        lengths = np.fromiter(map(len, words), np.int32, n)
        lines = text.split("\n")
        symbol = sum(not word[-1].isalnum() and word[-1] not in ".,;:?'\")" for word in words)
        pairs = set(zip(words, words[1:]))
        out[row, width - 1:] = (
            np.log1p(sizes[row]), lengths.mean(), len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
            (lengths <= 2).mean(), (lengths >= 15).mean(), sum(map(str.istitle, words)) / n, symbol / n,
            n / (1 + len(_SENTENCE_END.findall(text))), len(pairs) / max(1, n - 1))
    return out


def in_fold(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """Whether a document is in the fold that is held out: its id's checksum is divisible by ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def write_features(documents: DataFrame, path: str) -> DataFrame:
    """Write each document's features as one array column and read them back."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                rows = text_features(piece.column("text"))
                flat = pa.array(rows.ravel(), pa.float32())
                places = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.ListArray.from_arrays(places, flat)], ["doc_id", "features"])

    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(measure, "doc_id long, features array<float>").write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def training_rows(features: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``most`` labelled documents outside the held-out fold.

    Where there are more, those with the smallest hash of their id are used,
    so the choice is random but always the same.
    """
    chosen = (labels.where(~in_fold() & F.col(label).isin(0, 1))
              .select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(most))
    rows = features.join(chosen, F.col("doc_id") == F.col("labelled")).select("doc_id", "features", "label").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    values = rows.column("features").combine_chunks()
    values = values.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(FEATURES))
    return values.astype(np.float64), rows.column("label").to_numpy().astype(np.float64)


def score_quality(documents: DataFrame, labels: DataFrame, *, threshold: float = 0.3,
                  training_documents: int = 20_000) -> DataFrame:
    """Score every document's quality by what the labelled ones show.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (0 or 1; rows with other values are ignored). The model is
    fitted to at most ``training_documents`` labelled documents, none of them
    from the held-out fold, and sees nothing but the text.

    Returns a row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1,
    higher is better) and ``predicted``, 1 from ``threshold`` on. Null texts
    count as empty ones, which have the score of a text without any words; equal
    texts have equal scores. Without usable labels all scores are 0.5.
    """
    spark = documents.sparkSession
    features = write_features(documents, scratch_path(spark, "quality-features"))
    model = fit(*training_rows(features, labels, "quality", training_documents))
    return _scored(features, model, threshold)


def _scored(features: DataFrame, model: AdditiveModel, threshold: float) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            scores = model.score(values.reshape(batch.num_rows, len(FEATURES)).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return (features.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(in_fold(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))

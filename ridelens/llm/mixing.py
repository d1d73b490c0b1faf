"""Mixing of sources to target weights by hash thresholds.

Each document has a fixed random number, its hash. A source's budget is met by
taking the documents whose hash lies below a threshold, once more than the
budget takes the whole source. The threshold comes from histograms: sizes are
summed by source and leading hash bits, the running sum shows in which bucket
the budget ends, and only that bucket is summed again by its next bits. No
document is sorted, and a smaller budget takes a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.checkpoints import scratch_path

#: Hash bits that one histogram resolves, and how many histograms follow each
#: other: 48 bits tell documents apart in corpora of any size.
LEVEL_BITS, LEVELS = 12, 4
HASH_BITS = LEVEL_BITS * LEVELS


def target_sizes(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Share ``share`` times all sizes among the sources by weight.

    ``sources`` has ``source``, ``source_size`` and ``weight``. No target is
    above ``most`` times its source's size; what a source can't take goes to
    the others by weight, until none is above. Adds ``target``.
    """
    spent, weights = 0.0, None
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    # Sources that are full stay full, as the rate only rises, so each round
    # fills at least one more or is the last.
    while True:
        full = F.col("source_size") * most <= F.col("weight") * rate
        found = sources.agg(F.sum(F.when(full, F.col("source_size") * most)).alias("spent"),
                            F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        spent, weights = found.spent or 0.0, found.weights
        new = (total * share - spent) / weights if weights else rate
        if new <= rate or not weights:
            break
        rate = new
    target = F.least(F.col("source_size") * float(most), F.col("weight") * float(rate))
    return sources.withColumn("target", target.cast("double"))


def _thresholds(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source with a part still to take, the hash below which documents are taken."""
    place = sources.select("source", F.col("part").cast("double").alias("left"),
                           F.lit(0).cast("long").alias("threshold"))
    for level in range(1, LEVELS + 1):
        rest = HASH_BITS - level * LEVEL_BITS
        inside = documents if level == 1 else documents.join(
            place.select(F.col("source").alias("at"), "threshold"),
            F.col("source").eqNullSafe(F.col("at"))
            & (F.shiftright("hash", rest + LEVEL_BITS) == F.shiftright("threshold", rest + LEVEL_BITS)))
        counts = (inside.groupBy("source", F.shiftright("hash", rest).alias("bucket"))
                  .agg(F.sum("size").alias("size")))
        before = Window.partitionBy("source").orderBy("bucket")
        counts = counts.select(F.col("source").alias("at"), "bucket", "size",
                               (F.sum("size").over(before) - F.col("size")).alias("before"))
        # The bucket in which the part ends; at the last level, a document that
        # is taken where more than half of it fits.
        fits = F.col("before") + (F.col("size") / 2 if level == LEVELS else F.lit(0)) <= F.col("left")
        place = (place.join(counts, F.col("source").eqNullSafe(F.col("at")) & fits, "left")
                 .groupBy("source", "left", "threshold")
                 .agg(F.max(F.struct("bucket", "before")).alias("last"))
                 .select("source", (F.col("left") - F.coalesce("last.before", F.lit(0))).alias("left"),
                         F.coalesce(F.shiftleft(F.col("last.bucket") + (1 if level == LEVELS else 0), rest),
                                    F.col("threshold")).alias("threshold")))
    return place.select("source", "threshold")


def _hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 64 - HASH_BITS)


def _plan(documents: DataFrame, weights: DataFrame, size: Column, share: float, most: float,
          seed: int) -> tuple[DataFrame, DataFrame]:
    """Sizes and hashes of all documents, and per source (``at``) what is taken: both as written tables."""
    spark = documents.sparkSession
    path = scratch_path(spark, "mix")
    documents.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                     _hash(seed).alias("hash")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("named"), "weight")
    totals = (totals.join(weights, F.col("source").eqNullSafe(F.col("named")), "left")
              .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")))
    totals.write.parquet(f"{path}/totals")
    targets = target_sizes(spark.read.parquet(f"{path}/totals"), share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("whole", whole.cast("int"))
               .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))
    # A written table has a known size, so Spark can tell whether to broadcast it.
    thresholds = _thresholds(sizes, targets)
    (targets.join(thresholds.withColumnRenamed("source", "at"), F.col("source").eqNullSafe(F.col("at")))
     .select(F.col("source").alias("at"), "source_size", "target", "whole", "threshold")
     .write.parquet(f"{path}/thresholds"))
    return sizes, spark.read.parquet(f"{path}/thresholds")


def mix_sources(documents: DataFrame, weights: DataFrame, size: Column, *,
                share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often a training mix takes each document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; ``weights`` has
    ``source`` and a positive ``weight``, a null source standing for documents
    without one. Documents whose source has no weight are not taken. The mix
    holds ``share`` times the summed ``size`` of all documents, and a source
    at most ``most`` times its own.

    Returns a row per document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` (how often it is taken) and
    ``taken``, copies times size. A source's taken sizes differ from its target by less
    than its largest document. Rows that repeat both id and text are taken
    alike. A null or empty text has size 0 and is taken as its hash falls.
    Equal input and ``seed`` give equal results.
    """
    sizes, thresholds = _plan(documents, weights, size, share, most, seed)
    copies = F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int")
    return (sizes.join(thresholds, F.col("source").eqNullSafe(F.col("at")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def take_mix(documents: DataFrame, weights: DataFrame, size: Column, *,
             share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents of the mix that :func:`mix_sources` decides on, each as often as it is taken.

    Each row is judged by itself, so rows may repeat or lack their id.
    """
    _, thresholds = _plan(documents, weights, size, share, most, seed)
    rules = thresholds.select(F.struct("at", "whole", "threshold").alias("__rule"))
    copies = F.col("__rule.whole") + (_hash(seed) < F.col("__rule.threshold")).cast("int")
    return (documents.join(rules, F.col("source").eqNullSafe(F.col("__rule.at"))).where(copies > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), copies))).select(*documents.columns))

"""Keyed result tables fed by streaming queries.

A streaming aggregate in ``update`` mode emits, per micro-batch, the new
values of the keys that changed. ``ChangelogSink`` appends them to a Parquet
table under ``batch_id=<n>``; a replayed batch (after a failure) overwrites
its own folder, so the sink is idempotent and the pair of checkpoint and
table is exactly-once. ``read_latest`` reduces the changelog to the current
row per key with one aggregate.

``compact`` writes the current rows to a folder of their own beside the table
and then adds a line to a manifest that names this folder and the last batch
in it. Readers take the folder of the manifest's latest line and only the
batches after it. Until the line is there they go on as before, so a crash in
between loses nothing, and a stream may write while the table is compacted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MANIFEST = "through long, folder string"


class ChangelogSink:
    """``foreachBatch`` writer of upserted rows, one folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def _manifest_path(path: str) -> str:
    return f"{path.rstrip('/')}-compacted/manifest"


def _batches(spark: SparkSession, path: str, within: str = "") -> list[int]:
    """Ids of the batch folders under ``path``, of those that hold ``within`` where it is given."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch_id=*{within}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(str(f.getPath()).split("/batch_id=")[-1].split("/")[0]) for f in found)


def _compacted(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch of the latest compaction and the folder with its rows, (-1, None) before the first."""
    try:
        lines = spark.read.schema(MANIFEST).json(_manifest_path(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, None
    last = lines.agg(F.max(F.struct("through", "folder")).alias("m")).first().m
    return (last.through, last.folder) if last else (-1, None)


def read_log(spark: SparkSession, path: str, schema: StructType, through: int | None = None) -> DataFrame:
    """The rows of the latest compaction and of each batch after it, up to ``through``, with their ``batch_id``."""
    done, folder = _compacted(spark, path)
    newer = [n for n in _batches(spark, path) if n > done and (through is None or n <= through)]
    wide = StructType([*schema.fields, StructField("batch_id", LongType())])
    parts = []
    if folder:
        parts.append(spark.read.schema(schema).parquet(folder).withColumn("batch_id", F.lit(done).cast("long")))
    if newer:
        parts.append(spark.read.schema(wide).option("basePath", path)
                     .parquet(*[f"{path.rstrip('/')}/batch_id={n}" for n in newer]))
    if not parts:
        return spark.createDataFrame([], wide)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _latest(log: DataFrame, keys: Sequence[str], schema: StructType, order: Sequence[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                order: Sequence[str] = ("batch_id",), through: int | None = None) -> DataFrame:
    """The latest row per key of a changelog table (empty when no batch was written).

    The latest is the one of the last batch, or the greatest in the columns
    ``order``. ``through`` leaves out later batches.
    """
    done, folder = _compacted(spark, path)
    if folder and not any(done < n <= (n if through is None else through) for n in _batches(spark, path)):
        # Nothing came since the compaction, and that has one row per key already.
        return spark.read.schema(schema).parquet(folder)
    return _latest(read_log(spark, path, schema, through), keys, schema, order)


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
            order: Sequence[str] = ("batch_id",), through: int | None = None) -> int:
    """Store the latest row per key of a changelog table as one folder, and let readers start from there.

    Takes the batches up to ``through``, or all that are complete. Returns the
    last batch that the folder stands for, -1 for a table without any. Folders
    that no reader needs any more stay where they are: :func:`unused_folders`
    lists them for the storage's own clean-up.
    """
    done, _ = _compacted(spark, path)
    complete = _batches(spark, path, "/_SUCCESS")
    last = max((n for n in complete if through is None or n <= through), default=-1)
    if last <= done:
        return done
    folder = f"{path.rstrip('/')}-compacted/through-{last}-{uuid.uuid4().hex}"
    _latest(read_log(spark, path, schema, last), keys, schema, order).write.parquet(folder)
    # One line in one file, which appears whole or not at all.
    line = spark.createDataFrame([(last, folder)], MANIFEST)
    line.coalesce(1).write.mode("append").json(_manifest_path(path))
    return last


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of a changelog table that readers have no need of since its latest compaction."""
    done, folder = _compacted(spark, path)
    if folder is None:
        return []
    lines = spark.read.schema(MANIFEST).json(_manifest_path(path))
    old = [row.folder for row in lines.where(F.col("folder") != folder).collect()]
    return sorted(old) + [f"{path.rstrip('/')}/batch_id={n}" for n in _batches(spark, path) if n <= done]


def run_to_end(writer, checkpoint: str):
    """Start a streaming write that processes everything available, wait for it, and return it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

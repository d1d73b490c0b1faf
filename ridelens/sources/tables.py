"""Reading the service's extracts with their declared schemas.

Tables live as ``<base_dir>/<name>.parquet`` (a file or a folder of files).
The reader projects and casts to the declared schema; column pruning and
filters applied later still reach the Parquet scan, because the casts are
no-ops for columns already stored with the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_files(base_dir: str, name: str) -> str:
    """A pattern for file streams that matches table ``name``, be it one file or a folder of files."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` and cast them to their types.

    A missing column raises ``ValueError``: read as nulls, a misspelt
    ``is_delete`` would leave no live row.
    """
    schema = TABLE_SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"table {name} lacks column(s) {missing}")
    cols = []
    for field in schema.fields:
        src = present[field.name.lower()]
        if df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Load source table ``name`` from ``base_dir`` with its declared schema."""
    if fmt == "parquet":
        df = spark.read.options(**options).parquet(table_path(base_dir, name))
    else:
        df = spark.read.format(fmt).options(**options).load(f"{base_dir.rstrip('/')}/{name}")
    return conform(df, name)


class Tables:
    """Lazy accessor for the source tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

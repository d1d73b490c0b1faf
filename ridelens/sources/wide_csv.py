"""Reading the wide daily referral exports (a Date column, one count column per phone).

The exports can be wider than a CSV reader's column limit, since there is a
column per phone number, and files of one export may list their columns in
different orders. So each file is read as lines: its header line is split
into (position, name), every data line into (day, position, cell), and cells
are joined to the names of their own file. Only blank and numeric cells survive
the filter; headers that are neither digits, blank nor 'undefined' are
rejected by name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.phones import whole_number
from ridelens.operators.referral_screen import check_headers, refer_tallies_clean
from ridelens.operators.relational import enrich

# Name of the first column of every export.
DATE_HEADER = "Date"


def _unquoted(cell: Column) -> Column:
    cell = F.trim(cell)
    return F.when(cell.contains('"'), F.regexp_replace(cell, '^"|"$', "")).otherwise(cell)


def _cells(lines: DataFrame) -> DataFrame:
    """(file, day, pos, cell) of every cell after a line's first, which is its day; cells as written."""
    parts = F.split(F.regexp_replace("value", "\r$", ""), ",", -1)
    return lines.select("file", "day", F.posexplode(parts).alias("pos", "cell")).where("pos > 0")


def wide_counts_cells(spark: SparkSession, kind: str, paths: str | Sequence[str]) -> DataFrame:
    """Long cells (kind, day, header, tally) of one export's CSV files; blank cells are left out."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    # The day is cut off the line, so that a header line is found without splitting all the others.
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), "value",
        _unquoted(F.regexp_replace(F.substring_index("value", ",", 1), "\r$", "")).alias("day"))
    headers = _cells(lines.where(F.col("day") == DATE_HEADER)).select("file", "pos", _unquoted(F.col("cell")).alias("header"))
    # Checked here, since a column of blank cells leaves no trace below.
    check_headers(headers)
    # Most cells are blank: they are dropped as written, before any work on the others.
    values = (_cells(lines.where(F.col("day") != DATE_HEADER)).where("cell != ''")
              .withColumn("cell", _unquoted(F.col("cell"))).where("cell != ''"))
    return values.join(headers, ["file", "pos"]).select(
        F.lit(kind).alias("kind"), "day", "header", F.col("cell").try_cast("double").alias("tally"))


def read_wide_counts(spark: SparkSession, files: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Read each export kind's wide CSV files into one long table of positive counts.

    ``files`` maps an export kind ('option_selected', 'code_copied') to its
    file paths. Returns (kind, event_date, phone_number, n), one row per kind,
    day and phone with a positive total. Blank and 'undefined' columns are
    dropped; any other non-numeric header raises ``ValueError``.
    """
    long = None
    for kind, paths in files.items():
        cells = wide_counts_cells(spark, kind, paths)
        long = cells if long is None else long.unionByName(cells)
    return refer_tallies_clean(long, validate=False)


def refer_attempts_from_exports(cohort: DataFrame, spark: SparkSession,
                                files: Mapping[str, str | Sequence[str]], phone: str = "phone") -> DataFrame:
    """Attach ``refer_attempts`` to a cohort straight from the wide export files.

    Counts of both exports are summed per phone over every day; a cohort
    phone without counts gets 0.
    """
    counts = read_wide_counts(spark, files)
    per_phone = counts.groupBy(F.col("phone_number").alias("__phone")).agg(
        F.sum("n").cast("bigint").alias("refer_attempts"))
    keyed = cohort.withColumn("__phone_key", whole_number(phone))
    return enrich(keyed, per_phone, key="__phone_key", feature_key="__phone",
                  defaults={"refer_attempts": 0}).drop("__phone_key")

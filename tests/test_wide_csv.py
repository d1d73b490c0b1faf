"""The wide-export reader: made-up exports shaped like the referral-screen CSVs."""

import datetime
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ridelens.sources.wide_csv import read_wide_counts, refer_attempts_from_exports


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_reads_both_exports_with_blank_and_undefined_columns(spark):
    d = tempfile.mkdtemp(prefix="wide-")
    option = _write(d, "option.csv", "Date,5550000001,5550000002,undefined\n"
                    "2024/01/30,2,0,9\n2024/01/31,1,,9\n2024/2/1,4,0,9\n")
    # Second file of the same export lists its columns in another order.
    option2 = _write(d, "option2.csv", "Date,undefined,5550000003\n2024/2/1,3,2.0\n")
    code = _write(d, "code.csv", "Date,,5550000001,5550000002,undefined\n"
                  "2024/01/31,7,10,5,9\n2024/02/01,7,20,0,9\r\n")
    rows = read_wide_counts(spark, {"option_selected": [option, option2], "code_copied": code}).collect()
    got = {(r.kind, str(r.event_date), r.phone_number): r.n for r in rows}
    assert got == {
        ("option_selected", "2024-01-30", 5550000001): 2, ("option_selected", "2024-01-31", 5550000001): 1,
        ("option_selected", "2024-02-01", 5550000001): 4, ("option_selected", "2024-02-01", 5550000003): 2,
        ("code_copied", "2024-01-31", 5550000001): 10, ("code_copied", "2024-02-01", 5550000001): 20,
        ("code_copied", "2024-01-31", 5550000002): 5,
    }


def test_rejects_unknown_headers_by_name(spark):
    d = tempfile.mkdtemp(prefix="wide-")
    bad = _write(d, "bad.csv", "Date,5550000001,Total\n2024/01/30,2,2\n")
    with pytest.raises(ValueError, match="Total"):
        read_wide_counts(spark, {"option_selected": bad}).collect()


def test_attempts_from_exports(spark):
    d = tempfile.mkdtemp(prefix="wide-")
    option = _write(d, "option.csv", "Date,5550000001,5550000002,undefined\n"
                    "2024/01/30,2,0,9\n2024/01/31,1,,9\n2024/2/1,4,0,9\n")
    code = _write(d, "code.csv", "Date,,5550000001,5550000002,undefined\n"
                  "2024/01/31,7,10,5,9\n2024/02/01,7,20,0,9\n")
    cohort = spark.createDataFrame([("5550000001",), ("5550000002",), ("5559999999",), (None,)], "phone string")
    got = {r.phone: r.refer_attempts for r in refer_attempts_from_exports(
        cohort, spark, {"option_selected": option, "code_copied": code}).collect()}
    assert got == {"5550000001": 37, "5550000002": 5, "5559999999": 0, None: 0}


def test_repeated_lines_add_up(spark):
    d = tempfile.mkdtemp(prefix="wide-")
    option = _write(d, "option.csv", "Date,5550000001\n2024/01/30,2\n2024/01/30,2\n")
    assert [r.n for r in read_wide_counts(spark, {"option_selected": option}).collect()] == [4]


def test_rejects_an_unknown_header_over_blank_cells(spark):
    d = tempfile.mkdtemp(prefix="wide-")
    bad = _write(d, "bad.csv", "Date,5550000001,Total\n2024/01/30,2,\n")
    with pytest.raises(ValueError, match="Total"):
        read_wide_counts(spark, {"option_selected": bad}).collect()


def test_reads_quoted_cells(spark):
    d = tempfile.mkdtemp(prefix="wide-")
    option = _write(d, "option.csv", '"Date","5550000001", "5550000002" ,""\r\n"2024/01/30","2","","7"\r\n2024/1/31,"", "3" ,\r\n')
    rows = read_wide_counts(spark, {"option_selected": option}).collect()
    assert {(str(r.event_date), r.phone_number): r.n for r in rows} == {
        ("2024-01-30", 5550000001): 2, ("2024-01-31", 5550000002): 3}


def test_blank_cells_take_little_more_time_than_splitting_the_lines(spark, tmp_path):
    phones, days = 40_000, 1_000
    lines = [",".join(["Date", *(str(5550000000 + i) for i in range(phones))])]
    for i in range(days):
        day = datetime.date(2022, 1, 1) + datetime.timedelta(i)
        lines.append(f"{day:%Y/%m/%d}{',' * (i + 1)}{i + 1}{',' * (phones - i - 1)}")
    path = _write(tmp_path, "option.csv", "\n".join(lines) + "\n")

    def seconds(job):
        start = time.monotonic()
        job()
        return time.monotonic() - start

    def split_lines():
        cells = spark.read.text(path).select(F.posexplode(F.split("value", ",")))
        assert cells.where("col != ''").count() == 1 + phones + 2 * days

    def read():
        got = read_wide_counts(spark, {"option_selected": path}).collect()
        assert sorted((r.phone_number - 5550000000, r.n) for r in got) == [(i, i + 1) for i in range(days)]

    split_lines()
    read()
    times = min(seconds(split_lines) for _ in range(2)), min(seconds(read) for _ in range(2))
    assert times[1] < 3 * times[0] + 1

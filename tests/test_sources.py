"""Files in and out: line numbering across splits, CSV parsing, report round trips."""

from __future__ import annotations

import gzip
import os
import tempfile
from decimal import Decimal

import pytest

from storefront.sources import reports

# Made-up deliveries: a standard header, a swapped header with a quoted
# comma, a truncated line, an extra field, an empty line and a CR ending.
STANDARD = [
    "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
    "2019-10-01 00:00:01 UTC,view,1,10,a.b,acme,1.50,7,s",
    "2019-10-01 00:00:02 UTC,cart,2,10,,\"dom, tes\",2.00,8,s\r",
    "",
    "2019-10-01 00:00:03 UTC,view,3,10,a.b,acme",
    "2019-10-01 00:00:04 UTC,purchase,p-1,10,a.b,acme,12;50,9,s,extra",
    "2019-10-01 00:00:05,purchase,4,10,a.b,,3.25,9,s",
]
SWAPPED = [
    "event_time,event_type,product_id,category_id,category_code,brand,user_id,price",
    "2020-02-01 10:00:00 UTC,view,5,11,c.d,\"say \"\"hi\"\"\",77,9.99",
]


@pytest.fixture()
def delivery():
    root = tempfile.mkdtemp(prefix="delivery-")
    os.makedirs(f"{root}/part-000")
    with open(f"{root}/part-000/2019-Oct.csv", "w", newline="") as fh:
        fh.write("\n".join(STANDARD * 1) + "\n")
    with gzip.open(f"{root}/part-000/2020-Feb.csv.gz", "wt", newline="") as fh:
        fh.write("\n".join(SWAPPED) + "\n")
    return root


def test_report_round_trip_keeps_nulls_decimals_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, Decimal("1.50"), None, "a,b"), (1, Decimal("1.50"), None, "a,b"), (None, None, "x", "")],
        "n bigint, money decimal(28,2), note string, text string",
    )
    path = tempfile.mkdtemp(prefix="report-") + "/r"
    reports.write_report(df, path)
    back = reports.read_report(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(Exception):
        reports.write_report(df, path)
    reports.write_report(df.limit(1), path, mode="overwrite")
    assert reports.read_report(spark, path, df.schema).count() == 1


def test_unreadable_part_fails_the_read(spark):
    path = tempfile.mkdtemp(prefix="report-")
    with open(f"{path}/part-00000.csv", "w") as fh:
        fh.write("1,2\nnot-a-number,3\n")
    with pytest.raises(Exception):
        reports.read_report(spark, path, "a bigint, b bigint").collect()


def test_histogram_round_trip(spark):
    hist = spark.createDataFrame(
        [(0, 0.0, 1.5, 3), (1, 1.5, 3.0, 0)], "bin int, lower double, upper double, count bigint"
    )
    path = tempfile.mkdtemp(prefix="hist-") + "/h"
    reports.write_histogram(hist, path)
    assert [tuple(r) for r in reports.read_histogram(spark, path).collect()] == [
        (0, 0.0, 1.5, 3),
        (1, 1.5, 3.0, 0),
    ]


def test_batch_job_reads_csv_deliveries(spark, delivery):
    from storefront.plans.runner import read_log

    log = read_log(
        spark, [f"{delivery}/part-000/2019-Oct.csv", f"{delivery}/part-000/2020-Feb.csv.gz"], "csv"
    )
    assert log.count() == 4
    assert {r["month"] for r in log.select("month").collect()} == {"2019-10", "2020-02"}

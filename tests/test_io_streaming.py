"""Sinks that survive reruns, the topic log, and streaming bars with a watermark."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickbars.plans import io_jobs
from tickbars.sources.files import scan_tick_files


def test_tick_and_bar_tables_rerun_adds_nothing(spark, sf001, workdir):
    a = io_jobs.store_ticks(spark, sf001, f"{workdir}/t").count()
    b = io_jobs.store_ticks(spark, sf001, f"{workdir}/t").count()
    c = io_jobs.store_ticks(spark, sf001, f"{workdir}/t", batch="second").count()
    assert a == b and c == 2 * a
    bars = io_jobs.store_bars(spark, sf001, f"{workdir}/b")
    assert bars.count() == io_jobs.store_bars(spark, sf001, f"{workdir}/b").count()
    assert dict(bars.dtypes)["close"] == "decimal(19,3)" and dict(bars.dtypes)["first_ts"] == "timestamp"


def test_bootstrap_keeps_rows(spark, sf001, workdir):
    first = io_jobs.bootstrap(spark, sf001, f"{workdir}/w", database="boot_test")
    n = first.count()
    spark.sql("INSERT INTO boot_test.users VALUES (1, 'u', 'a', 'b')")
    again = io_jobs.bootstrap(spark, sf001, f"{workdir}/w", database="boot_test")
    assert again.count() == n
    assert spark.table("boot_test.users").count() == 1


def test_file_scan_keeps_carriage_returns_and_order(spark, workdir):
    os.makedirs(f"{workdir}/files/desk", exist_ok=True)
    with open(f"{workdir}/files/desk/A.csv", "w", newline="") as fh:
        fh.write("x1\ny2\r\n\nx4\nx4\n")
    with open(f"{workdir}/files/B.csv", "w", newline="") as fh:
        fh.write("b1\n")
    got = sorted((r.source, r.seq, r.line) for r in scan_tick_files(spark, f"{workdir}/files").collect())
    assert got == [("B.csv", 1, "b1"), ("desk/A.csv", 1, "x1"), ("desk/A.csv", 2, "y2\r"),
                   ("desk/A.csv", 3, ""), ("desk/A.csv", 4, "x4"), ("desk/A.csv", 5, "x4")]
    with pytest.raises(Exception):
        scan_tick_files(spark, f"{workdir}/missing").count()


def test_file_scan_names_files_that_would_be_left_out(spark, workdir):
    os.makedirs(f"{workdir}/files/desk")
    for name in ("a.csv", "_SUCCESS", "desk/_g.csv"):
        with open(f"{workdir}/files/{name}", "w") as fh:
            fh.write("x\n")
    with pytest.raises(ValueError, match="desk/_g.csv"):
        scan_tick_files(spark, f"{workdir}/files")


def _message(ts, price, volume=1):
    # Made-up tick message for the test log.
    return json.dumps({"tickerType": "FXUS", "time": ts, "last": {"value": price, "currency": "RUB"},
                       "volume": volume})


def _write_log_file(path, topic, rows, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = pa.table({
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([r[0] for r in rows], pa.int64()),
        "key": pa.array([topic] * len(rows)),
        "value": pa.array([r[1] for r in rows]),
        "timestamp": pa.array([dt.datetime(2024, 3, 4, 11)] * len(rows), pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


LATE_CASE = [
    [(1, _message("2024-03-04 10:00:05", 2)), (0, _message("2024-03-04 10:00:05", 1)),
     (2, _message("2024-03-04 10:00:50", 3))],
    [(3, _message("2024-03-04 10:02:00", 4))],
    [(4, _message("2024-03-04 10:03:00", 5))],
    [(5, _message("2024-03-04 10:00:10", 99)), (6, _message("2024-03-04 10:04:00", 6))],
]


@pytest.fixture
def codes(spark):
    return (spark.createDataFrame([("FXUS",)], "code string"),
            spark.createDataFrame([("RUB",)], "code string"))


def _write_frames(path, rows, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = pa.table({
        "frame_id": pa.array([r[0] for r in rows], pa.int64()),
        "conn_id": pa.array(["c1"] * len(rows)),
        "kind": pa.array([r[1] for r in rows]),
        "payload": pa.array([r[2] for r in rows]),
        "received_at": pa.array([dt.datetime(2024, 3, 4, 10)] * len(rows), pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))

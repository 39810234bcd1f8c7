"""Landed files whose names, lines or dates are unusual: each line appears exactly once."""

from __future__ import annotations

import os

import pytest

from salesstrata.sources import csv_files as C
from salesstrata.streaming import ingest
from tests import golden

LINE = golden.LINES[0]


@pytest.fixture
def landing(tmp_path):
    folder = str(tmp_path / "landing")
    golden.write_csv(folder, "s1.csv", lines=[LINE])
    golden.write_csv(folder, "s[1].csv", lines=[LINE, "", "  ", LINE])
    golden.write_csv(folder, "SALES.CSV", lines=[LINE])
    golden.write_csv(folder, "two.csv", lines=[LINE + ",x"], header=golden.HEADER + ",Region")
    golden.write_csv(folder, "late start.csv", lines=[LINE, LINE], header="\n" + golden.HEADER)
    golden.write_csv(folder, "blank.csv", lines=[" "], header="")
    os.utime(os.path.join(folder, "s1.csv"), (0, 0))
    return folder


def per_file(bronze) -> dict[str, tuple[int, int]]:
    rows = [(r["_source_file_path"].rsplit("/", 1)[-1], r["order_id"] is not None) for r in bronze.collect()]
    return {name: (sum(f == name and ok for f, ok in rows), sum(f == name and not ok for f, ok in rows)) for name, _ in rows}


EXPECTED = {"s1.csv": (1, 0), "s[1].csv": (2, 2), "SALES.CSV": (1, 0), "two.csv": (1, 0), "late start.csv": (2, 1)}


@pytest.mark.parametrize("method", ["peek", "scan"])
def test_batch_reads_each_line_once(spark, landing, method):
    assert per_file(C.bronze_from_csv(spark, landing, header_method=method)) == EXPECTED


def test_stream_reads_each_line_once(spark, landing, tmp_path):
    out = str(tmp_path / "bronze")
    ingest.bronze_stream(spark, landing, out, str(tmp_path / "checkpoint")).awaitTermination()
    assert per_file(ingest.read_bronze(spark, out) if hasattr(ingest, "read_bronze") else spark.read.option("recursiveFileLookup", "true").parquet(out)) == EXPECTED

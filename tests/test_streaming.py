"""Streaming jobs: every file once across restarts, gold equal to the batch gold."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesstrata.operators.layers import gold, silver
from salesstrata.sources import csv_files as C
from salesstrata.sources.records import read_table, records_as_bronze
from salesstrata.streaming import gold as G
from salesstrata.streaming import ingest, refresh
from tests import golden
from tests.conftest import normalized

# Invented deliveries: the golden lines split over three files landing in turn,
# the last one late (dated before the others) and with a malformed line.
DELIVERIES = [
    ("d1.csv", golden.LINES[:3], golden.HEADER),
    ("d2.csv", golden.LINES[3:6] + [golden.LINES[0]], golden.HEADER),
    ("d3.csv", [line.replace("2024-01-07", "2023-06-01") for line in golden.LINES[6:]] + ["cut,short"], golden.HEADER),
]


def _land(folder, items, t0=1_700_000_000):
    for i, (name, lines, header) in enumerate(items):
        path = golden.write_csv(folder, name, lines=lines, header=header)
        os.utime(path, (t0 + i * 100, t0 + i * 100))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_bronze_stream_each_file_once_across_restarts(spark, tmp_path):
    watched, out, cp = str(tmp_path / "w"), str(tmp_path / "bronze"), str(tmp_path / "cp")
    _land(watched, DELIVERIES[:2])
    _run(ingest.bronze_stream(spark, watched, out, cp))
    _run(ingest.bronze_stream(spark, watched, out, cp))  # restart with nothing new
    _land(watched, DELIVERIES[2:], t0=1_700_000_200)
    _run(ingest.bronze_stream(spark, watched, out, cp))
    streamed = ingest.read_bronze(spark, out)
    batch = C.bronze_from_csv(spark, watched)
    cols = [c for c in streamed.columns if c != "_ingested_at"]
    assert normalized(streamed.select(*cols).collect()) == normalized(batch.select(*cols).collect())
    per_file = {r[0]: r[1] for r in streamed.groupBy("_source_file_path").agg(F.countDistinct("_ingested_at")).collect()}
    assert set(v for v in per_file.values()) == {1}


def test_layered_stream_gold_equals_batch_gold(spark, tmp_path):
    watched, out, cp = str(tmp_path / "w"), str(tmp_path / "layers"), str(tmp_path / "cp")
    _land(watched, DELIVERIES[:1])
    _run(refresh.layered_refresh_stream(spark, watched, out, cp))
    _land(watched, DELIVERIES[1:], t0=1_700_000_100)
    _run(refresh.layered_refresh_stream(spark, watched, out, cp))
    layers = refresh.read_layers(spark, out)
    expected_gold = gold(silver(C.bronze_from_csv(spark, watched)))
    assert normalized(layers["gold"].collect()) == normalized(expected_gold.collect())
    assert layers["bronze"].count() == layers["silver"].count() == 9 + 1 + 1


def test_layered_stream_replayed_batch_is_idempotent(spark, tmp_path):
    watched, out, cp = str(tmp_path / "w"), str(tmp_path / "layers"), str(tmp_path / "cp")
    _land(watched, DELIVERIES)
    _run(refresh.layered_refresh_stream(spark, watched, out, cp))
    # Forget the last commit, as if the job died after writing its last batch.
    commits = os.path.join(cp, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(refresh.layered_refresh_stream(spark, watched, out, cp))
    layers = refresh.read_layers(spark, out)
    expected_gold = gold(silver(C.bronze_from_csv(spark, watched)))
    assert normalized(layers["gold"].collect()) == normalized(expected_gold.collect())
    assert layers["silver"].count() == 11


def test_gold_stream_equals_batch_gold(spark, tables_dir, tmp_path):
    records = read_table(spark, tables_dir, "sales_transactions")
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())
    src = str(tmp_path / "records")
    for i, name in enumerate(files):
        part = records.where(F.col("source_file") == name).toPandas()
        path = os.path.join(src, name + ".parquet")
        os.makedirs(src, exist_ok=True)
        part.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    gold_root, cp = str(tmp_path / "gold"), str(tmp_path / "cp")
    _run(G.gold_summary_stream(spark, G.record_stream(spark, src, files_per_batch=3), gold_root, cp))
    expected = gold(silver(records_as_bronze(records)))
    assert normalized(G.read_gold(spark, gold_root).collect()) == normalized(expected.collect())


def test_late_file_with_an_old_timestamp_is_not_skipped(spark, tmp_path):
    watched, out, cp = str(tmp_path / "w"), str(tmp_path / "bronze"), str(tmp_path / "cp")
    _land(watched, DELIVERIES[:1])
    _run(ingest.bronze_stream(spark, watched, out, cp))
    # Lands after the first run but keeps a timestamp a month older than it.
    _land(watched, DELIVERIES[1:2], t0=1_700_000_000 - 30 * 86_400)
    _run(ingest.bronze_stream(spark, watched, out, cp))
    assert ingest.read_bronze(spark, out).count() == 3 + 4


def _batches(root):
    return len(os.listdir(root))


def test_small_files_share_a_refresh(spark, tmp_path):
    watched, out = str(tmp_path / "w"), str(tmp_path / "layers")
    _land(watched, DELIVERIES)
    _run(refresh.layered_refresh_stream(spark, watched, out, str(tmp_path / "cp"), files_per_batch=None))
    assert _batches(out + "/gold") == 1 and refresh.read_layers(spark, out)["silver"].count() == 11


def test_small_record_files_share_a_gold_update(spark, small_dir, tmp_path):
    records, src, out = read_table(spark, small_dir, "sales_transactions"), str(tmp_path / "records"), str(tmp_path / "gold")
    records.repartition(5).write.parquet(src)
    _run(G.gold_summary_stream(spark, G.record_stream(spark, src, files_per_batch=None), out, str(tmp_path / "cp")))
    assert _batches(out) == 1
    assert normalized(G.read_gold(spark, out).collect()) == normalized(gold(silver(records_as_bronze(records))).collect())


def test_small_files_share_a_bronze_batch(spark, tmp_path):
    watched, out = str(tmp_path / "w"), str(tmp_path / "bronze")
    _land(watched, DELIVERIES)
    _run(ingest.bronze_stream(spark, watched, out, str(tmp_path / "cp"), files_per_batch=None))
    assert _batches(out) == 1 and ingest.read_bronze(spark, out).count() == 11


LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_csv_files_are_looked_up_many_to_a_task(spark, tmp_path):
    _land(str(tmp_path / "w"), DELIVERIES)
    spark.conf.set(LOOKUP_TASKS, "10000")  # Spark's own value: a task for each file
    C.read_raw_csv(spark, str(tmp_path / "w"))
    assert int(spark.conf.get(LOOKUP_TASKS)) <= 4 * spark.sparkContext.defaultParallelism


def test_record_files_are_looked_up_many_to_a_task(spark, small_dir, tmp_path):
    records = str(tmp_path / "records")
    read_table(spark, small_dir, "sales_transactions").limit(5).write.parquet(records)
    spark.conf.set(LOOKUP_TASKS, "10000")  # Spark's own value: a task for each file
    _run(G.gold_summary_stream(spark, G.record_stream(spark, records), str(tmp_path / "gold"), str(tmp_path / "cp")))
    assert int(spark.conf.get(LOOKUP_TASKS)) <= 4 * spark.sparkContext.defaultParallelism

"""Consecutive pairs per group against a brute-force count, including a very large group."""

from __future__ import annotations

import random
from collections import Counter

from salesstrata.operators.sequence import consecutive_pairs


def brute(rows):
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    out = Counter()
    for seq in by_key.values():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            out[(a, b)] += 1
    return out


def run(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = consecutive_pairs(df, "k", ["o"], "v", num_partitions=parts).collect()
    return Counter({(r["from_value"], r["to_value"]): r["transitions"] for r in got})


def test_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(7)
    values = ["A", "B", "C", None]
    rows = []
    # One key holds a third of all rows, so it spans many range partitions.
    rows += [("hot", i, rnd.choice(values)) for i in range(3000)]
    for k in range(2000):
        for i in range(rnd.randint(1, 4)):
            rows.append((f"k{k:04d}", i, rnd.choice(values)))
    rnd.shuffle(rows)
    assert run(spark, rows, parts=16) == brute(rows)


def test_single_rows_and_empty_partitions(spark):
    rows = [("a", 1, "X"), ("b", 1, "Y"), ("b", 2, "Y"), ("c", 5, None), ("c", 9, "Z")]
    assert run(spark, rows, parts=8) == brute(rows)
    assert sum(brute(rows).values()) == len(rows) - 3


def test_worker_functions_do_not_need_this_package(tmp_path):
    # Python workers may not have the package installed; what they run must
    # travel by value and load in an interpreter that cannot import it.
    import os
    import subprocess
    import sys

    import pandas as pd
    from pyspark import cloudpickle

    from salesstrata.operators.sequence import _pair_counter
    from salesstrata.sources.csv_files import _first_line_reader

    for i, fn in enumerate((_pair_counter(), _first_line_reader())):
        (tmp_path / f"f{i}.pkl").write_bytes(cloudpickle.dumps(fn))
    batch = pd.DataFrame({"pid": [0, 0], "group_key": ["a", "a"], "value": ["X", "Y"]})
    batch.to_pickle(tmp_path / "batch.pkl")
    script = (
        "import pickle, pandas as pd\n"
        "import importlib.util\n"
        "assert importlib.util.find_spec('salesstrata') is None\n"
        "f0 = pickle.load(open('f0.pkl', 'rb')); pickle.load(open('f1.pkl', 'rb'))\n"
        "out = list(f0(iter([pd.read_pickle('batch.pkl')])))\n"
        "assert out[0].query(\"kind == 'pair'\")['n'].tolist() == [1]\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr

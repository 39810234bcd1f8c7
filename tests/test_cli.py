"""The command line runs a refresh and a report."""

from __future__ import annotations

import uuid

from salesstrata.__main__ import main
from tests import golden


def test_refresh_and_report(spark, tmp_path, small_dir, capsys):
    landing = str(tmp_path / "landing")
    golden.write_csv(landing)
    schema = "c" + uuid.uuid4().hex[:8]
    code = main(["refresh", "--landing", landing, "--catalog", "cli", "--schema", schema,
                 "--location", str(tmp_path / "wh")])
    assert code == 0
    assert "completed silver net revenue equals gold net revenue" in capsys.readouterr().out
    golden.write_csv(landing, "late.csv", lines=["broken,line"])
    assert main(["refresh", "--landing", landing, "--catalog", "cli", "--schema", schema]) == 1
    out = str(tmp_path / "report")
    assert main(["report", "gold_cardinality", "--tables", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1

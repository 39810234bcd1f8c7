"""Strict refresh: refused lines with their reasons, and loads that stop."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.plans import strict
from salesstrata.plans.pipeline import Comments, ingest_bronze
from salesstrata.sources.tables import Namespace, read_table
from tests import golden
from tests.conftest import normalized

# Made up for the test: every line but the last has one fault.
FAULTY = {
    "broken,line": "malformed line",
    ",2024-01-05,C1,Lamp,Home & Kitchen,1,10.00,0,Card,North,COMPLETED": "no order_id",
    "F1,2024-02-30,C1,Lamp,Home & Kitchen,1,10.00,0,Card,North,COMPLETED": "order_date is not a date: '2024-02-30'",
    "F2,2024-01-05,C1,Lamp,Home & Kitchen,two,10.00,,Card,North,COMPLETED": "quantity is not a int: 'two'; no discount_pct",
}
NEGATIVE = "F3,2024-01-05,C1,Lamp,Home & Kitchen,-1,10.00,0,Card,North,COMPLETED"


@pytest.fixture()
def landed(spark, tmp_path):
    golden.write_csv(str(tmp_path / "landing"), lines=[*golden.LINES, *FAULTY, NEGATIVE])
    return str(tmp_path / "landing"), Namespace("strict", uuid.uuid4().hex[:8])


def test_refused_lines_are_set_aside_with_a_reason(spark, landed):
    gold = strict.strict_refresh(spark, *landed, Comments())
    bronze, silver, refused = (read_table(spark, landed[1], t) for t in (S.BRONZE_TABLE, S.SILVER_TABLE, strict.REFUSED_TABLE))
    assert sorted(r["reason"] for r in refused.collect()) == sorted(FAULTY.values())
    assert refused.where("reason = 'malformed line'").first()["content"] == "broken,line"
    assert silver.count() + refused.count() == bronze.count()
    assert silver.where("order_id = 'F3'").count() == 1  # unlikely values are not refused
    assert gold.where(F.greatest(*(F.col(c).isNull() for c in ("order_date", *gold.columns[3:])))).isEmpty()


def test_bad_text_in_silver_stops_the_load(spark, landed):
    landing, ns = landed
    strict.strict_refresh(spark, landing, ns, Comments())
    before = [normalized(read_table(spark, ns, t).collect()) for t in (S.SILVER_TABLE, S.GOLD_TABLE)]
    ingest_bronze(spark, landing, ns, Comments())
    with pytest.raises(Exception, match="not a date|not a int"):
        strict.build_layers(spark, ns, Comments(), accepted=lambda bronze: bronze)
    assert [normalized(read_table(spark, ns, t).collect()) for t in (S.SILVER_TABLE, S.GOLD_TABLE)] == before

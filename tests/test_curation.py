"""The curated layer: odd keys, repeated ids, and what is read and shuffled to build it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from derrick.plans.curation import GRAINS, curate_facts, judged
from derrick.sources.lake import new_run_dir
from derrick.sources.releases import read_mart
from derrick.sources.schemas import SCHEMAS

DAY, NEXT = date(2024, 3, 1), date(2024, 3, 2)
# Made-up production rows: id, well and day. Well 9 isn't registered, and the row with id 5 arrived twice.
PRODUCTION = [(1, 1, DAY), (2, 1, DAY), (3, 1, NEXT), (4, None, DAY), (5, 2, DAY), (5, 2, DAY), (6, 9, DAY), (7, 9, DAY), (8, 2, None)]
EXPECTED = {(1, "superseded", 2), (4, "missing_key", None), (6, "unknown_well", None), (7, "unknown_well", None), (8, "missing_key", None)}


def _production(spark):
    rows = spark.createDataFrame(PRODUCTION, "id long, well_id long, prod_date date")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["production"]])


def test_only_rows_that_are_not_current_are_read_again(spark):
    root, lake = new_run_dir(spark, "source"), new_run_dir(spark, "lake")
    for table in ("wells", *GRAINS):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{root}/{table}")
    wells = spark.createDataFrame([(1,), (2,)], "well_id long")
    wells = wells.select(*[(F.col(f.name) if f.name == "well_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["wells"]])
    wells.write.mode("append").parquet(f"{root}/wells")
    _production(spark).write.mode("append").parquet(f"{root}/production")

    found = curate_facts(spark, root, lake)
    assert {(r["id"], r["reason"], r["current_id"]) for r in found.collect()} == EXPECTED
    assert sorted(r["id"] for r in read_mart(spark, lake, "curated_production").collect()) == [2, 3, 5, 5]
    assert sorted(r["id"] for r in read_mart(spark, lake, "quarantine_production").collect()) == [4, 6, 7, 8]
    files = [path for path in found.inputFiles() if spark.read.parquet(path).count()]
    assert spark.read.parquet(*files).count() == len(EXPECTED)


def test_facts_are_not_shuffled_to_meet_a_few_repeats(spark, capsys):
    wells = spark.createDataFrame([(1,), (2,)], "well_id long")
    rows = judged(_production(spark), GRAINS["production"], wells)
    assert {(r["id"], r["reason"], r["current_id"]) for r in rows.filter("reason IS NOT NULL").collect()} == EXPECTED
    capsys.readouterr()
    rows.explain()
    assert "prod_date" not in "".join(line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line)

"""Jobs that keep datasets current: stops, restarts and late rows neither lose nor repeat anything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from derrick.plans import lake
from derrick.plans.production import daily_production
from derrick.sources.lake import new_run_dir
from derrick.sources.releases import read_mart
from derrick.sources.schemas import TIME_COLUMNS
from derrick.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _source(spark, root: str, condition: str) -> str:
    """A copy of the fact tables with the rows that had arrived by some time."""
    path = new_run_dir(spark, "source")
    for table in TIME_COLUMNS:
        read_table(spark, root, table).filter(condition).write.parquet(f"{path}/{table}.parquet")
    return path


def test_ingest_survives_a_stop(spark, odd, monkeypatch):
    root = new_run_dir(spark, "lake")
    lake.incremental_ingest_into(spark, _source(spark, odd, "id <= 300"), root)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(lake, "write_progress", stop)  # the files are there, the note that they are is not
        with pytest.raises(KeyboardInterrupt):
            lake.incremental_ingest_into(spark, _source(spark, odd, "id <= 500"), root)
    landed = lake.incremental_ingest_into(spark, odd, root)
    whole = lake.ingest_tables(spark, odd, new_run_dir(spark, "lake"), tuple(TIME_COLUMNS))
    assert _rows(landed) == _rows(whole)
    for table in TIME_COLUMNS:
        ids = spark.read.parquet(f"{root}/raw/{table}").groupBy("id").count()
        assert ids.filter("count > 1").isEmpty()
        assert ids.count() == read_table(spark, odd, table).count()
    assert _rows(lake.incremental_ingest_into(spark, odd, root)) == _rows(whole)


def test_upsert_takes_late_rows_into_their_days(spark, odd):
    marts = new_run_dir(spark, "marts")
    production = read_table(spark, odd, "production")
    assert lake.upsert_daily_production(spark, _source(spark, odd, "id % 4 = 1 AND id < 4000"), marts) > 0
    # The rest arrives later, with higher ids but days that the mart has.
    late = production.withColumn("id", F.when((F.col("id") % 4 == 1) & (F.col("id") < 4000), F.col("id")).otherwise(F.col("id") + 10_000))
    path = new_run_dir(spark, "source")
    late.write.parquet(f"{path}/production.parquet")
    lake.upsert_daily_production(spark, path, marts)
    assert _rows(read_mart(spark, marts, "mart_daily_production")) == _rows(daily_production(production))
    assert lake.upsert_daily_production(spark, path, marts) == 0

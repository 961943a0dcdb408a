"""Pre-failure labels maintained from two streams: pump readings and the failure log.

A reading is labelled 1 when its pump fails within the next 48 hours. Either
side may arrive late: a reading can come after the failure that covers it, and
a failure can be logged after readings already labelled 0. Each micro-batch
therefore

1. appends the batch's failures to a failure log kept beside the sink (one
   folder per batch, rewritten whole on a replay);
2. collects the calendar days the batch touches: the days of its readings and
   the (at most three) days each new failure's window covers;
3. relabels every reading of those days, old and new, against the whole
   failure log, and writes those days as a new version.

Labels of other days cannot change, so the sink always equals the batch
labelling of everything that has arrived. A replayed batch rewrites the same
days with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.operators.temporal import label_within_horizon
from derrick.sources.lake import new_run_dir, shared_work_dir
from derrick.streaming.aggregates import stream_table
from derrick.streaming.sinks import read_days, write_days


def _events(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    r = stream_table(spark, root, "pump_sensors", max_files).select(
        F.lit("r").alias("kind"), "id", "pump_id", "ts", F.lit(None).cast("timestamp_ntz").alias("fail_ts")
    )
    f = stream_table(spark, root, "pump_failures", max_files).select(
        F.lit("f").alias("kind"), "id", "pump_id", F.lit(None).cast("timestamp_ntz").alias("ts"), "fail_ts"
    )
    return r.unionByName(f)


def _touched_days(readings: DataFrame, failures: DataFrame, horizon_hours: int) -> list:
    window_days = failures.filter(F.col("fail_ts").isNotNull() & F.col("pump_id").isNotNull()).select(
        F.explode(
            F.sequence(
                F.to_date(F.col("fail_ts") - F.make_dt_interval(F.lit(0), F.lit(horizon_hours), F.lit(0), F.lit(0))),
                F.to_date("fail_ts"),
            )
        ).alias("date")
    )
    days = readings.select(F.to_date("ts").alias("date")).unionByName(window_days).distinct()
    return [r[0] for r in days.collect()]


def apply_batch(batch: DataFrame, batch_id: int, sink: str, horizon_hours: int = 48) -> None:
    """Fold one micro-batch of readings and failures into the label sink."""
    spark = batch.sparkSession
    shared_work_dir(spark)
    batch = batch.persist()
    readings = batch.filter(F.col("kind") == "r").select("id", "pump_id", "ts")
    new_failures = batch.filter(F.col("kind") == "f").select("id", "pump_id", "fail_ts")
    log = f"{sink}/failures"
    new_failures.write.mode("overwrite").parquet(f"{log}/batch={int(batch_id)}")
    failures = spark.read.parquet(log).select("id", "pump_id", "fail_ts")
    days = _touched_days(readings, new_failures, horizon_hours)
    labels = f"{sink}/labels"
    if days:
        dated = [d for d in days if d is not None]
        cond = F.col("date").isin(dated) if dated else F.lit(False)
        if len(dated) < len(days):
            cond = cond | F.col("date").isNull()
        rows, old = readings, read_days(spark, labels)
        if old is not None:
            old = old.filter(cond).select("id", "pump_id", "ts")
            rows = old.join(readings.select("id"), "id", "left_anti").unionByName(readings)
        out = label_within_horizon(rows, failures, horizon_hours=horizon_hours)
        write_days(out.withColumn("date", F.to_date("ts")), labels)
    batch.unpersist()


def run_label_stream(
    spark: SparkSession, root: str, sink: str, checkpoint: str, max_files: int | None = None, horizon_hours: int = 48
) -> None:
    """Process everything that has arrived in both streams, then stop."""
    q = (
        _events(spark, root, max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: apply_batch(df, bid, sink, horizon_hours))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_labels(spark: SparkSession, sink: str) -> DataFrame:
    """The label sink's rows: id, pump_id, ts, pre_failure."""
    return read_days(spark, f"{sink}/labels").select("id", "pump_id", "ts", "pre_failure")


def pre_failure_labels_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Pre-failure labels computed from readings and failures read as streams."""
    work_dir = work_dir or new_run_dir(spark, "pre-failure-stream")
    run_label_stream(spark, root, f"{work_dir}/sink", f"{work_dir}/checkpoint")
    return read_labels(spark, f"{work_dir}/sink")

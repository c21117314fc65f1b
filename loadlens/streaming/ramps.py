"""Forecast errors, ramps and irregular steps maintained incrementally as load rows stream in.

A late period changes only its own ramp and the ramp of the next period of
its series, and that next period is at most one step (15 minutes) later.  So
each micro-batch recomputes just the (series, UTC day) buckets holding its
rows and the buckets one step later, from the staged table:

* inside a bucket the previous row comes from a lag over the bucket's rows;
* the first row of a bucket takes the last row of the nearest earlier day,
  looked up in a maintained table of day-end rows (one row per series-day)
  with a per-series window, so no pairs of days are ever formed.

Results go to append-only tables with the micro-batch id as version; readers
take the latest version per key.  A replayed batch recomputes the same
buckets (they are derived from the batch's keys, not from what was new), so
the tables converge whatever the restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.feeds import LOAD, PERIOD_KEY, SERIES
from loadlens.functions.timebucket import elapsed_seconds, step_interval
from loadlens.operators import mart as M
from loadlens.operators import staging as S
from loadlens.plans.warehouse import Warehouse
from loadlens.session import materialized
from loadlens.streaming.feeds import stage_batch

_DAY = "bucket_day"

RAMP_SCHEMA = T.StructType([
    T.StructField("point_code", T.StringType()), T.StructField(PERIOD_KEY, T.TimestampNTZType()),
    T.StructField("actual_load_mw", T.DecimalType(12, 3)),
    T.StructField("forecast_error_mw", T.DecimalType(13, 3)),
    T.StructField("ramp_mw", T.DecimalType(13, 3)),
    T.StructField("previous_period_end_utc", T.TimestampNTZType()),
    T.StructField("version", T.LongType())])

DAY_END_SCHEMA = T.StructType([
    T.StructField("point_code", T.StringType()), T.StructField(_DAY, T.DateType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("end_actual", T.DecimalType(12, 3)), T.StructField("version", T.LongType())])


def _ramps_path(wh: Warehouse) -> str:
    return f"{wh.root}/mart/load_ramps"


def _day_ends_path(wh: Warehouse) -> str:
    return f"{wh.root}/mart/load_day_ends"


def create_tables(wh: Warehouse) -> None:
    for path, schema in ((_ramps_path(wh), RAMP_SCHEMA), (_day_ends_path(wh), DAY_END_SCHEMA)):
        wh.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def latest(df: DataFrame, keys) -> DataFrame:
    """The highest version of every key (a partial group limit before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "version")


def read_ramps(wh: Warehouse) -> DataFrame:
    """Current errors and ramps: one row per staged load period."""
    return latest(wh.spark.read.schema(RAMP_SCHEMA).parquet(_ramps_path(wh)),
                  [*SERIES, PERIOD_KEY])


def read_gaps(wh: Warehouse) -> DataFrame:
    """Current irregular steps: periods whose previous period is not exactly one step earlier.

    A gap closed by a late row disappears (its period's latest version points
    at the late row), and a late row that splits a step brings its own rows.
    """
    rows = read_ramps(wh).where(F.col("previous_period_end_utc").isNotNull() & (
        (F.col(PERIOD_KEY) - F.col("previous_period_end_utc")) != step_interval()))
    return rows.select(*SERIES, PERIOD_KEY, "previous_period_end_utc",
                       elapsed_seconds(PERIOD_KEY, "previous_period_end_utc")
                       .alias("period_gap_seconds"))


def update_ramps(wh: Warehouse, batch_keys: DataFrame, version: int) -> None:
    """Recompute the buckets touched by ``batch_keys`` (series, period) and append them."""
    spark = wh.spark
    keys = batch_keys.where(F.col(PERIOD_KEY).isNotNull())
    touched = materialized(
        keys.select(*SERIES, F.col(PERIOD_KEY).cast("date").alias(_DAY)).unionByName(
            keys.select(*SERIES, (F.col(PERIOD_KEY) + step_interval()).cast("date").alias(_DAY)))
        .distinct())
    staged = wh.staged(LOAD).select(*SERIES, PERIOD_KEY, "forecast_load_mw", "actual_load_mw") \
        .withColumn(_DAY, F.col(PERIOD_KEY).cast("date"))
    rows = staged.join(touched, on=[*SERIES, _DAY], how="left_semi")

    # Day ends: maintained ends of the touched series plus the touched buckets' new ends.
    bucket_ends = rows.groupBy(*SERIES, _DAY).agg(
        F.max_by(F.struct(F.col(PERIOD_KEY).alias("ts"), F.col("actual_load_mw").alias("a")),
                 F.col(PERIOD_KEY)).alias("_e")) \
        .select(*SERIES, _DAY, F.col("_e.ts").alias("end_ts"), F.col("_e.a").alias("end_actual"))
    known = latest(spark.read.schema(DAY_END_SCHEMA).parquet(_day_ends_path(wh)), [*SERIES, _DAY]) \
        .join(touched.select(*SERIES).distinct(), on=list(SERIES), how="left_semi") \
        .join(bucket_ends.select(*SERIES, _DAY), on=[*SERIES, _DAY], how="left_anti")
    ends = known.unionByName(bucket_ends)
    # Carry into each touched bucket: the end of the nearest earlier day (a per-series window
    # over the series' day ends, with the touched buckets as markers).
    marks = touched.select(*SERIES, _DAY, F.lit(None).cast("timestamp_ntz").alias("end_ts"),
                           F.lit(None).cast("decimal(12,3)").alias("end_actual"),
                           F.lit(True).alias("_mark"))
    timeline = ends.withColumn("_mark", F.lit(False)).unionByName(marks)
    # A marker sorts before its own day's end, so only strictly earlier days precede it.
    before = Window.partitionBy(*SERIES).orderBy(F.col(_DAY), F.col("_mark").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    end_struct = F.when(~F.col("_mark"), F.struct(F.col("end_ts").alias("ts"),
                                                  F.col("end_actual").alias("a")))
    carry = timeline.withColumn("_carry", F.last(end_struct, ignorenulls=True).over(before)) \
        .where(F.col("_mark")).select(*SERIES, _DAY, "_carry")

    in_day = Window.partitionBy(*SERIES, _DAY).orderBy(PERIOD_KEY)
    prev = F.coalesce(F.lag(F.struct(F.col(PERIOD_KEY).alias("ts"),
                                     F.col("actual_load_mw").alias("a"))).over(in_day), F.col("_carry"))
    out = rows.join(carry, on=[*SERIES, _DAY], how="left").withColumn("_prev", prev)
    ramp = F.when(F.col(PERIOD_KEY) - F.col("_prev.ts") == step_interval(),
                  F.col("actual_load_mw") - F.col("_prev.a"))
    result = M.with_forecast_error(out).select(
        *SERIES, PERIOD_KEY, "actual_load_mw", "forecast_error_mw", ramp.alias("ramp_mw"),
        F.col("_prev.ts").alias("previous_period_end_utc"),
        F.lit(int(version)).cast("bigint").alias("version"))
    result.write.mode("append").parquet(_ramps_path(wh))
    bucket_ends.withColumn("version", F.lit(int(version)).cast("bigint")) \
        .write.mode("append").parquet(_day_ends_path(wh))


def stage_and_update(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch: stage its load rows, then refresh the ramps its periods touch."""
    stage_batch(wh, LOAD, batch)
    keys = S.typed_records(batch, LOAD).select(*SERIES, PERIOD_KEY)
    update_ramps(wh, keys, batch_id)


def ramp_stream(raw_stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Start a stream that stages raw load rows and maintains errors and ramps."""
    create_tables(wh)
    writer = raw_stream.writeStream.foreachBatch(
        lambda df, batch_id: stage_and_update(wh, df, batch_id)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

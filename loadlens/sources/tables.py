"""Readers for the landed tables, always with an explicit schema.

Parquet scans get column pruning and filter pushdown from Catalyst; passing
the schema avoids inference jobs and pins the types the operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadlens.feeds import FeedSpec

GRID_AREAS_SCHEMA = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("step_minutes", T.IntegerType()),
    T.StructField("parent_area", T.StringType()),
])

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("group_code", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FETCH_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("group_code", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("error_text", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """A raw (landing) feed table: text fields plus raw_id, series and ingested_at."""
    return spark.read.schema(spec.raw_schema()).parquet(table_path(data_dir, spec.raw_table))


def read_grid_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(GRID_AREAS_SCHEMA).parquet(table_path(data_dir, "grid_areas"))


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_PAGES_SCHEMA).parquet(table_path(data_dir, "feed_pages"))


def read_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FETCH_ATTEMPTS_SCHEMA).parquet(table_path(data_dir, "fetch_attempts"))

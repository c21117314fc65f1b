import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from loadlens.feeds import GENERATION, LOAD
from loadlens.sources.tables import FEED_PAGES_SCHEMA, FETCH_ATTEMPTS_SCHEMA


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("loadlens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadlens-ckpt-"))
    return session


def _raw_rows(spec, records):
    names = spec.raw_schema().fieldNames()
    rows = []
    for i, rec in enumerate(records, start=1):
        row = {n: None for n in names}
        row.update({"raw_id": i, "area_code": "CTR", "point_code": "MP-1"})
        row.update(rec)
        rows.append(tuple(row[n] for n in names))
    return rows


# Hand-sized feeds (made up for the tests), listed in arrival order.  They
# exercise a decimal comma, rounding of a fourth decimal, a missing period, a
# NULL actual and a NULL forecast, an off-grid row, a zero actual, a carry
# across empty days and a clock-change night, a respelled key and a revision.
LOAD_RECORDS = [
    {"dtime_utc": "2024-09-30 21:45:00", "business_date": "2024-09-30", "load_fcst": "1010", "load_actual": "1000", "dtime": "2024-09-30 23:45:00"},
    {"dtime_utc": "2024-09-30 22:00:00", "business_date": "2024-09-30", "load_fcst": "1090,5", "load_actual": "1100,5"},
    {"dtime_utc": "2024-09-30 22:15:00", "business_date": "2024-10-01", "load_fcst": "1050", "load_actual": "1050"},
    {"dtime_utc": "2024-09-30 22:45:00", "business_date": "2024-10-01", "load_fcst": "1230", "load_actual": "1200.0005"},
    {"dtime_utc": "2024-09-30 23:00:00", "business_date": "2024-10-01", "load_fcst": "1210", "load_actual": None},
    {"dtime_utc": "2024-09-30 23:15:00", "business_date": "2024-10-01", "load_fcst": None, "load_actual": "1250"},
    {"dtime_utc": "2024-09-30 23:20:00", "business_date": "2024-10-01", "load_fcst": "20", "load_actual": "0"},
    {"dtime_utc": "2024-09-30 23:30:00", "business_date": "2024-10-01", "load_fcst": "1260", "load_actual": "1300"},
    {"dtime_utc": "2024-10-27 00:45:00", "business_date": "2024-10-27", "load_fcst": "950", "load_actual": "900"},
    {"dtime_utc": "2024-10-27 01:00:00", "business_date": "2024-10-27", "load_fcst": "780", "load_actual": "799.5"},
    {"dtime_utc": "2024-09-30T22:00:00", "business_date": "2024-09-30", "load_fcst": "8888", "load_actual": "8888"},
]

GENERATION_RECORDS = [
    {"dtime_utc": "2024-09-30 21:45:00", "business_date": "2024-09-30", "demand": "1000.001", "pv": "0", "wi": "100"},
    {"dtime_utc": "2024-09-30 22:00:00", "business_date": "2024-09-30", "demand": "1100,502", "pv": "10", "wi": "150"},
    {"dtime_utc": "2024-09-30 22:15:00", "business_date": "2024-10-01", "demand": "1050", "pv": None, "wi": "120"},
    {"dtime_utc": "2024-09-30 22:30:00", "business_date": "2024-10-01", "demand": "1111", "pv": "5", "wi": "5"},
    {"dtime_utc": "2024-09-30 22:45:00", "business_date": "2024-10-01", "demand": "1200.001", "pv": "50", "wi": "250"},
    {"dtime_utc": "2024-09-30 23:00:00", "business_date": "2024-10-01", "demand": "1215", "pv": "20", "wi": "200"},
    {"dtime_utc": "2024-09-30 23:30:00", "business_date": "2024-10-01", "demand": "1290", "pv": "80", "wi": "320"},
    {"dtime_utc": "2024-10-27 01:00:00", "business_date": "2024-10-27", "demand": None, "pv": "0", "wi": "90"},
]


def write_feeds(spark, folder, load_records=LOAD_RECORDS, generation_records=GENERATION_RECORDS):
    """Write the hand-sized feeds and a one-area grid table as landed Parquet tables."""
    spark.createDataFrame(_raw_rows(LOAD, load_records), LOAD.raw_schema()) \
        .write.mode("overwrite").parquet(f"{folder}/load_feed.parquet")
    spark.createDataFrame(_raw_rows(GENERATION, generation_records), GENERATION.raw_schema()) \
        .write.mode("overwrite").parquet(f"{folder}/generation_feed.parquet")
    spark.createDataFrame([], FEED_PAGES_SCHEMA).write.mode("overwrite") \
        .parquet(f"{folder}/feed_pages.parquet")
    spark.createDataFrame([], FETCH_ATTEMPTS_SCHEMA).write.mode("overwrite") \
        .parquet(f"{folder}/fetch_attempts.parquet")
    spark.createDataFrame([("CTR", "Central", "Europe/Warsaw", 15, None)],
                          "area_code string, area_name string, time_zone string, "
                          "step_minutes int, parent_area string") \
        .write.mode("overwrite").parquet(f"{folder}/grid_areas.parquet")
    return folder


@pytest.fixture(scope="session")
def fixture_dir(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("feeds")))

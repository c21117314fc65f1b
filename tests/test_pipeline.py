"""Write jobs: staging reruns, batch rejection, landing pages, publishing and snapshots."""

import json
from datetime import date, datetime

import pytest

from conftest import LOAD_RECORDS, write_feeds
from loadlens.plans import jobs
from loadlens.sources.tables import FEED_PAGES_SCHEMA


def _page(page_id, feed, day, page_no, body, fetched="2026-07-01 00:00:00"):
    return (page_id, feed, "CTR", "BG-1", date.fromisoformat(day), page_no, f"u{page_id}",
            datetime.fromisoformat(fetched), body)


def _records(*pairs):
    # Made-up feed records for the test: (dtime_utc, load_actual).
    return [{"point_code": "MP-1", "area_code": "CTR", "dtime_utc": d, "business_date": "2024-10-28",
             "load_actual": a, "load_fcst": 100.5} for d, a in pairs]


def _feeds_with_pages(spark, folder, pages, load_records=LOAD_RECORDS):
    write_feeds(spark, folder, load_records=load_records)
    spark.createDataFrame(pages, FEED_PAGES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/feed_pages.parquet")
    return folder


def _next_day(*values, day="2024-10-28"):
    return _page(int(day[-2:]), "load", day, 0, json.dumps({"value": _records(
        *((f"{day} 00:{15 * n:02d}:00", v) for n, v in enumerate(values))), "nextLink": None}))


def test_quality_reports_are_empty_for_a_rejected_feed(spark, tmp_path):
    bad = [*LOAD_RECORDS, {"dtime_utc": None, "business_date": "2024-10-01"}]
    folder = write_feeds(spark, str(tmp_path), load_records=bad)
    assert jobs.data_quality_report(spark, folder).count() == 0
    assert jobs.generation_quality_report(spark, folder).count() == 1

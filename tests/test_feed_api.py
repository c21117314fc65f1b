"""The feed reader and backfill over pages served from local files (no network)."""

import json

import pytest
from loadlens.sources.feed_api import default_url_template, read_feed


def _serve(folder, day, pages):
    """Write one day's pages as files chained by file:// nextLinks."""
    for i, body in enumerate(pages):
        if isinstance(body, dict) and i + 1 < len(pages):
            body = dict(body, nextLink=f"file://{folder}/load-{day}-{i + 1}.json")
        text = body if isinstance(body, str) else json.dumps(body)
        (folder / f"load-{day}-{i}.json").write_text(text)


def _rec(t, actual, **extra):
    # Made-up feed records for the test.
    return dict({"point_code": "MP-1", "area_code": "CTR", "dtime_utc": t,
                 "business_date": t[:10], "load_actual": actual}, **extra)


def _template(folder):
    return f"file://{folder}/load-{{day}}-0.json"


def test_pages_follow_next_link_and_keep_number_text(spark, tmp_path):
    _serve(tmp_path, "2024-10-28", [
        {"value": [_rec("2024-10-28 00:00:00", "1,5"), _rec("2024-10-28 00:15:00", None)]},
        '{"value": [{"point_code": "MP-1", "dtime_utc": "2024-10-28 00:30:00", '
        '"load_actual": 18256.120, "quality_flag": "x"}], "nextLink": null}'])
    _serve(tmp_path, "2024-10-29", [{"value": []}])
    rows = read_feed(spark, "load", "2024-10-28", "2024-10-29", _template(tmp_path),
                     wait_s=0).orderBy("request_date", "page_no", "position").collect()
    assert [(r.page_no, r.position, r.dtime_utc, r.load_actual) for r in rows] == [
        (0, 0, "2024-10-28 00:00:00", "1,5"), (0, 1, "2024-10-28 00:15:00", None),
        (1, 0, "2024-10-28 00:30:00", "18256.120")]
    assert rows[2].area_code is None


def test_start_after_end_reads_nothing(spark, tmp_path):
    assert read_feed(spark, "load", "2024-10-29", "2024-10-28", _template(tmp_path)).count() == 0


# Made-up broken bodies: truncated JSON, an error object without records, and no file.
@pytest.mark.parametrize("body", ["{\"value\": [", "{\"error\": \"throttled\"}", None])
def test_unusable_or_missing_pages_fail(spark, tmp_path, body):
    if body is not None:
        (tmp_path / "load-2024-10-28-0.json").write_text(body)
    with pytest.raises(Exception):
        read_feed(spark, "load", "2024-10-28", "2024-10-28", _template(tmp_path),
                  attempts=2, wait_s=0).collect()


def test_default_url_asks_for_one_day():
    url = default_url_template("https://feeds.example/api/load").format(day="2024-06-14")
    assert url.endswith("?$filter=business_date%20eq%20%272024-06-14%27&$first=200")


def test_groups_split_days_into_partitions(spark, tmp_path):
    for group in ("BG-1", "BG-2"):
        folder = tmp_path / group
        folder.mkdir()
        _serve(folder, "2024-10-28", [{"value": [_rec("2024-10-28 00:00:00", group[-1])]}])
    template = f"file://{tmp_path}/{{group}}/load-{{day}}-0.json"
    df = read_feed(spark, "load", "2024-10-28", "2024-10-28", template, wait_s=0,
                   groups=("BG-1", "BG-2"))
    assert df.rdd.getNumPartitions() == 2
    assert sorted((r.group_code, r.load_actual) for r in df.collect()) == [("BG-1", "1"), ("BG-2", "2")]

"""The paginated JSON feed as a Spark data source, fetched on the executors.

One input partition per business day, or per (balancing group, business
day) when ``groups`` is given: a partition requests its first page, follows
``nextLink`` until it is missing or empty, and yields the records in page and
position order.  Groups split a day's requests over many tasks, so the fetch
scales with the number of groups, not with one task per day.  Each page gets ``attempts`` tries with a
``timeout_s`` limit and a fixed ``wait_s`` pause; every failed request is
retried, and the last failure fails the task (and so the job).  A body that
is not JSON or has no ``value`` key fails at once: retrying cannot fix it.

JSON numbers are kept as their source text, so ``18256.120`` stays
``18256.120``.  Missing fields are NULL and unknown fields are dropped.

Usage::

    register(spark)
    spark.read.format("loadlens_feed").option("feed", "load")
         .option("start", "2024-06-14").option("end", "2024-06-30")
         .option("url_template", URL).load()

``url_template`` holds ``{day}`` for the business date (and ``{group}`` when
``groups``, a comma-separated list, is given); the default asks the feed's
endpoint for one day with pages of ``page_size`` records.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from loadlens.feeds import feed

RECORD_COLUMNS = ("group_code", "request_date", "page_no", "position", "area_code", "point_code")


def default_url_template(base_url: str, page_size: int = 200) -> str:
    """``<base>?$filter=business_date eq '<day>'&$first=<n>``, percent-encoded."""
    filt = urllib.parse.quote("business_date eq '") + "{day}" + urllib.parse.quote("'")
    return f"{base_url}?$filter={filt}&$first={int(page_size)}"


def business_days(start: str, end: str) -> list[str]:
    """Every day from start to end, both included; empty when start is after end."""
    s, e = date.fromisoformat(start), date.fromisoformat(end)
    return [(s + timedelta(days=i)).isoformat() for i in range(max(0, (e - s).days + 1))]


def fetch_page(url: str, attempts: int = 5, timeout_s: float = 30.0, wait_s: float = 5.0) -> dict:
    """GET one page with retries; parse it, keeping JSON numbers as their text."""
    last = None
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                body = resp.read().decode("utf-8")
            break
        except OSError as exc:
            last = exc
            if attempt == attempts - 1:
                raise RuntimeError(f"page failed after {attempts} attempts: {url}") from last
            time.sleep(wait_s)
    page = json.loads(body, parse_float=str, parse_int=str)
    if not isinstance(page, dict) or "value" not in page:
        raise ValueError(f"page without a value array: {url}")
    return page


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


class DayPartition(InputPartition):
    def __init__(self, day: str, group: str | None = None):
        super().__init__((group, day))
        self.day = day
        self.group = group


class FeedReader(DataSourceReader):
    def __init__(self, schema, options):
        self.options = options
        self.spec = feed(options.get("feed", "load"))
        self.fields = [f.name for f in schema.fields][len(RECORD_COLUMNS):]

    def partitions(self):
        days = business_days(self.options["start"], self.options["end"])
        groups = [g.strip() for g in self.options.get("groups", "").split(",") if g.strip()]
        if not groups:
            return [DayPartition(d) for d in days]
        return [DayPartition(d, g) for g in groups for d in days]

    def read(self, partition):
        if partition is None:  # an empty day range plans no partitions
            return
        opts = self.options
        url = opts["url_template"].format(day=partition.day, group=partition.group or "")
        attempts = int(opts.get("attempts", 5))
        timeout_s = float(opts.get("timeout_s", 30))
        wait_s = float(opts.get("wait_s", 5))
        day = date.fromisoformat(partition.day)
        page_no = 0
        while url:
            page = fetch_page(url, attempts, timeout_s, wait_s)
            for position, rec in enumerate(page.get("value") or []):
                rec = rec if isinstance(rec, dict) else {}
                yield (partition.group, day, page_no, position, _text(rec.get("area_code")),
                       _text(rec.get("point_code")), *[_text(rec.get(f)) for f in self.fields])
            url = page.get("nextLink")
            page_no += 1


class FeedDataSource(DataSource):
    """``spark.read.format("loadlens_feed")``: one feed, one partition per business day."""

    @classmethod
    def name(cls):
        return "loadlens_feed"

    def schema(self):
        spec = feed(self.options.get("feed", "load"))
        cols = ["group_code string", "request_date date", "page_no int", "position int",
                "area_code string", "point_code string"] + [f"{f} string" for f in spec.fields]
        return ", ".join(cols)

    def reader(self, schema):
        return FeedReader(schema, self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedDataSource)


def read_feed(spark: SparkSession, feed_name: str, start: str, end: str, url_template: str,
              attempts: int = 5, wait_s: float = 5.0, timeout_s: float = 30.0, groups=()):
    """The feed's records for the business days start..end (both included), per group
    when ``groups`` are given."""
    register(spark)
    return (spark.read.format("loadlens_feed").option("feed", feed_name)
            .option("start", start).option("end", end).option("url_template", url_template)
            .option("attempts", attempts).option("wait_s", wait_s).option("timeout_s", timeout_s)
            .option("groups", ",".join(groups)).load())

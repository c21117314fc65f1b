"""Properties: the bucketed previous-row lookup equals a plain per-series lag."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.operators.measures import sum_mw
from loadlens.operators.timeseries import previous_period

SCHEMA = T.StructType([T.StructField("point_code", T.StringType()),
                       T.StructField("period_end_utc", T.TimestampNTZType()),
                       T.StructField("actual_load_mw", T.DecimalType(12, 3))])

series_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]),
              st.integers(min_value=0, max_value=4000),
              st.one_of(st.none(), st.integers(min_value=0, max_value=99999))),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series_rows)
def test_previous_period_matches_plain_lag(spark, rows):
    start = datetime(2024, 10, 26, 20, 0)
    # Steps of 5 minutes spread the keys over two weeks, so buckets and carries both occur.
    data = [(s, start + timedelta(minutes=5 * k * (1 + k % 7)),
             None if v is None else Decimal(v) / 1000) for s, k, v in rows]
    data = list({(s, t): (s, t, v) for s, t, v in data}.values())
    got = {(r.point_code, r.period_end_utc): (r.previous_period_end_utc, r.previous_actual_load_mw)
           for r in previous_period(spark.createDataFrame(data, SCHEMA)).collect()}
    expected = {}
    for s in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == s), key=lambda d: d[1])
        prev = (None, None)
        for _, t, v in ordered:
            expected[(s, t)] = prev
            prev = (t, None if v is None else Decimal(v).quantize(Decimal("0.001")))
    assert got == expected


def test_result_independent_of_partitioning(spark):
    data = [("A", datetime(2024, 1, 1) + timedelta(minutes=15 * i), Decimal(i)) for i in range(300)]
    df = spark.createDataFrame(data, SCHEMA)
    a = sorted(map(tuple, previous_period(df.repartition(1)).collect()))
    b = sorted(map(tuple, previous_period(df.repartition(7)).collect()))
    assert a == b


def test_previous_period_of_odd_series(spark):
    t = [datetime(2024, 1, 1, h) for h in range(3)]
    # Made-up rows: a series without a code, a missing value, and a row without a time.
    rows = [(None, t[0], Decimal(1)), (None, t[1], Decimal(2)), ("A", None, Decimal(3)), ("A", t[0], None), ("A", t[2], Decimal(4))]
    found = previous_period(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == [*SCHEMA.fieldNames(), "previous_period_end_utc", "previous_actual_load_mw"]
    assert {tuple(r) for r in found.collect()} == {
        (None, t[0], Decimal(1), None, None), (None, t[1], Decimal(2), t[0], Decimal(1)), ("A", None, Decimal(3), None, None),
        ("A", t[0], None, None, Decimal(3)), ("A", t[2], Decimal(4), t[0], None)}


def test_sum_mw_equals_the_decimal_sum(spark):
    most = Decimal("999999999.999")
    rows = [("most", most)] * 50 + [("least", -most)] * 50 + [("mixed", Decimal(v)) for v in ("0.001", "-0.002", "12.5")] \
        + [("mixed", None), ("none", None), (None, Decimal("0.007"))]
    sums = spark.createDataFrame(rows, "series string, mw decimal(12,3)").groupBy("series").agg(
        sum_mw(F.col("mw")).alias("exact"), F.sum("mw").alias("plain"))
    assert "sum(cast((mw" in sums._jdf.queryExecution().optimizedPlan().toString()  # longs, not decimals, are handed on
    found = {r.series: (r.exact, r.plain) for r in sums.collect()}
    assert found["none"] == (None, None) and found["mixed"][0] == Decimal("12.499") and found[None][0] == Decimal("0.007")
    assert len(found) == 5 and all(exact == plain for exact, plain in found.values())

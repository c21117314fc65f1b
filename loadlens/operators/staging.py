"""Raw -> staged: typing, whole-batch validation and first-version deduplication.

Staging semantics:

* Every raw row is validated before anything is deduplicated.  A NULL key or
  business date, or non-NULL text that does not parse (or overflows
  ``decimal(12,3)``), rejects the whole batch, even when the offending row would
  lose deduplication.
* One staged row per (point_code, period_end_utc), compared as instants, so two
  spellings of one instant are one key.  The lowest raw_id wins; later versions
  (revisions, replays) are ignored even when the winner carries NULLs.
* Keys already staged are never updated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.feeds import PERIOD_KEY, SERIES, FeedSpec
from loadlens.functions.parsing import parse_date, parse_decimal, parse_utc

#: Marker in the error raised when a staging batch is rejected.
REJECTED_MARKER = "STAGING_BATCH_REJECTED"

VIOLATION_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("raw_id", T.LongType()),
    T.StructField("column_name", T.StringType()), T.StructField("raw_text", T.StringType()),
    T.StructField("reason", T.StringType())])
VIOLATION_COLUMNS = tuple(VIOLATION_SCHEMA.fieldNames())


class BatchRejected(RuntimeError):
    """A staging batch held rows that violate the staged table's constraints."""

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.violations = violations


def typed_records(raw: DataFrame, spec: FeedSpec, keep_key_text: bool = False) -> DataFrame:
    """Type and rename every raw row (no validation, no deduplication).

    Unparseable text becomes NULL here; :func:`validated` is what rejects it.
    ``keep_key_text`` also keeps the key's landed spelling as ``dtime_utc``.
    """
    cols = [F.col("raw_id").alias("source_raw_id"), F.col("point_code"), F.col("area_code"),
            parse_utc("dtime_utc").alias(PERIOD_KEY)]
    if keep_key_text:
        cols.append(F.col("dtime_utc"))
    if spec.keeps_local_dtime:
        cols.append(F.col("dtime").alias("local_dtime_raw"))
    cols.append(parse_date("business_date").alias("business_date"))
    cols += [parse_decimal(raw_field).alias(staged) for raw_field, staged in spec.measures]
    cols.append(parse_utc("publication_ts_utc").alias("published_at_utc"))
    return raw.select(*cols)


def violation_checks(spec: FeedSpec) -> list[tuple[str, str, Column, Column]]:
    """(column_name, reason, raw_text, violated) for every staging constraint of a feed."""
    checks = [
        ("dtime_utc", "null_key", F.lit(None).cast("string"), F.col("dtime_utc").isNull()),
        ("business_date", "null_business_date", F.lit(None).cast("string"),
         F.col("business_date").isNull()),
        ("dtime_utc", "bad_timestamp", F.col("dtime_utc"),
         F.col("dtime_utc").isNotNull() & parse_utc("dtime_utc").isNull()),
        ("publication_ts_utc", "bad_timestamp", F.col("publication_ts_utc"),
         F.col("publication_ts_utc").isNotNull() & parse_utc("publication_ts_utc").isNull()),
        ("business_date", "bad_date", F.col("business_date"),
         F.col("business_date").isNotNull() & parse_date("business_date").isNull()),
    ]
    for raw_field in spec.measure_fields:
        checks.append((raw_field, "bad_number", F.col(raw_field),
                       F.col(raw_field).isNotNull() & parse_decimal(raw_field).isNull()))
    return checks


def any_violation(spec: FeedSpec) -> Column:
    cond = F.lit(False)
    for _, _, _, violated in violation_checks(spec):
        cond = cond | violated
    return cond


def has_violations(*batches: tuple[DataFrame, FeedSpec]) -> bool:
    """Whether any of the (raw rows, feed) batches breaks a staging constraint.

    One parallel aggregate over all batches; one boolean goes to the driver.
    """
    flags = [raw.select(any_violation(spec).alias("_bad")) for raw, spec in batches]
    union = flags[0]
    for f in flags[1:]:
        union = union.unionByName(f)
    return bool(union.agg(F.max("_bad").alias("bad")).first()["bad"])


def constraint_violations(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per (raw row, column, reason) that would reject a staging batch."""
    found = F.filter(
        F.array(*[F.when(violated, F.struct(F.lit(name).alias("column_name"),
                                            text.cast("string").alias("raw_text"),
                                            F.lit(reason).alias("reason")))
                  for name, reason, text, violated in violation_checks(spec)]),
        lambda v: v.isNotNull())
    return (raw.where(any_violation(spec))
            .select(F.lit(spec.name).alias("feed"), "raw_id", F.explode(found).alias("v"))
            .select("feed", "raw_id", "v.column_name", "v.raw_text", "v.reason"))


def validated(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Pass raw rows through unchanged, failing the job at the first violating row.

    The check is a filter fused into the scan stage, so validation costs no
    extra pass over the raw table and always runs on every row before any
    shuffle (and therefore before deduplication).  Use
    :func:`constraint_violations` to list what failed.
    """
    guard = F.when(any_violation(spec),
                   F.raise_error(F.concat(F.lit(f"{REJECTED_MARKER}: {spec.name} raw_id="),
                                          F.col("raw_id").cast("string"))))
    return raw.where(F.coalesce(guard.cast("boolean"), F.lit(True)))


def is_rejection(exc: BaseException) -> bool:
    return REJECTED_MARKER in str(exc)


def first_version(typed: DataFrame, series=SERIES, key: str = PERIOD_KEY,
                  order: str = "source_raw_id", keep_null_keys_apart: bool = False) -> DataFrame:
    """Keep, per series and period, the row with the smallest ``order`` value.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle: each map task already keeps one row per key, so a key replayed
    millions of times costs one row per task in the exchange, not one task
    holding every copy.  The result stays hash-partitioned on (series, key).
    With ``keep_null_keys_apart`` every NULL-key row stays a row of its own.
    """
    parts = [F.col(c) for c in series] + [F.col(key)]
    if keep_null_keys_apart:
        parts.append(F.when(F.col(key).isNull(), F.col(order)))
    w = Window.partitionBy(*parts).orderBy(F.col(order).asc())
    return typed.withColumn("_version", F.row_number().over(w)) \
        .where(F.col("_version") == 1).drop("_version")


def staged_rows(raw: DataFrame, spec: FeedSpec, series=SERIES) -> DataFrame:
    """Validated, typed, first-version rows of a raw feed (not yet written)."""
    return first_version(typed_records(validated(raw, spec), spec), series=series)


def staged_columns(spec: FeedSpec) -> list[str]:
    cols = ["point_code", "area_code", PERIOD_KEY]
    if spec.keeps_local_dtime:
        cols.append("local_dtime_raw")
    cols += ["business_date", *spec.measure_columns, "published_at_utc", "source_raw_id"]
    return cols


def new_keys(batch: DataFrame, existing: DataFrame, series=SERIES, key: str = PERIOD_KEY) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing`` (a NULL key matches nothing)."""
    keys = [*series, key]
    return batch.join(existing.select(*keys), on=keys, how="left_anti")

"""Feed descriptions: which text fields each feed lands and how they are typed.

Both feeds share one code path; a :class:`FeedSpec` tells the generic operators
which raw fields exist and which of them are MW measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

#: Series columns: one series is one metering point.
SERIES = ("point_code",)

#: Time key of staged rows: the period's end in UTC, held as TIMESTAMP_NTZ.
PERIOD_KEY = "period_end_utc"

#: Every stored MW value.
MW = T.DecimalType(12, 3)


@dataclass(frozen=True)
class FeedSpec:
    """One landed feed: its raw text fields and how staging types them."""

    name: str
    raw_table: str
    fields: tuple[str, ...]
    #: (raw field, staged column) for every MW measure, in staged order.
    measures: tuple[tuple[str, str], ...]
    #: Whether the staged table keeps the local wall-clock label verbatim.
    keeps_local_dtime: bool

    @property
    def measure_fields(self) -> tuple[str, ...]:
        return tuple(raw for raw, _ in self.measures)

    @property
    def measure_columns(self) -> tuple[str, ...]:
        return tuple(staged for _, staged in self.measures)

    def raw_schema(self) -> T.StructType:
        """Schema of the raw (landing) table: text fields plus lineage columns."""
        cols = [T.StructField("raw_id", T.LongType()),
                T.StructField("area_code", T.StringType()),
                T.StructField("point_code", T.StringType())]
        cols += [T.StructField(f, T.StringType()) for f in self.fields]
        cols.append(T.StructField("ingested_at", T.TimestampType()))
        return T.StructType(cols)


# The load feed's nine text fields, in landing order.
LOAD = FeedSpec(
    name="load",
    raw_table="load_feed",
    fields=("dtime", "period", "dtime_utc", "load_fcst", "period_utc",
            "load_actual", "business_date", "publication_ts", "publication_ts_utc"),
    measures=(("load_fcst", "forecast_load_mw"), ("load_actual", "actual_load_mw")),
    keeps_local_dtime=True,
)

# The generation feed's nine text fields, in landing order.
GENERATION = FeedSpec(
    name="generation",
    raw_table="generation_feed",
    fields=("dtime", "dtime_utc", "business_date", "demand", "pv", "wi",
            "swm_p", "swm_np", "publication_ts_utc"),
    measures=(("demand", "demand_mw"), ("pv", "pv_mw"), ("wi", "wind_mw"),
              ("swm_p", "swm_parallel_mw"), ("swm_np", "swm_non_parallel_mw")),
    keeps_local_dtime=False,
)

FEEDS = {LOAD.name: LOAD, GENERATION.name: GENERATION}


def feed(name: str) -> FeedSpec:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None

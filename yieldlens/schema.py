"""Column names and Spark schemas of the raw, curated and summary tables."""

from pyspark.sql import types as T

# The nine fields of a raw test event, in upload order.
EVENT_FIELDS = [
    "event_id",
    "chip_id",
    "chip_type",
    "fab",
    "test_type",
    "measurement",
    "passed",
    "timestamp",
    "operator_id",
]

# Landing-directory parts that the file layout adds to every raw row.
LANDING_FIELDS = ["year", "month", "day"]

RAW_COLUMNS = EVENT_FIELDS + LANDING_FIELDS

_TYPES = {"measurement": T.DoubleType(), "passed": T.BooleanType()}


def _field(name: str) -> T.StructField:
    return T.StructField(name, _TYPES.get(name, T.StringType()), True)


EVENT_SCHEMA = T.StructType([_field(n) for n in EVENT_FIELDS])

RAW_SCHEMA = T.StructType(
    [_field(n) for n in EVENT_FIELDS]
    + [T.StructField(n, T.IntegerType(), True) for n in LANDING_FIELDS]
)

# Rejected raw events carry their landing day as text besides.
DEAD_LETTER_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("landed", T.StringType(), True)])

# Curated column order: the join key first, the lookup attributes and event
# time after the raw columns, and the two partition columns last, which is
# how Spark returns a table partitioned by fab and event_date.
CURATED_COLUMNS = [
    "chip_type",
    "event_id",
    "chip_id",
    "test_type",
    "measurement",
    "passed",
    "timestamp",
    "operator_id",
    "year",
    "month",
    "day",
    "family",
    "launch_year",
    "event_ts",
    "fab",
    "event_date",
]

CURATED_PARTITIONS = ["fab", "event_date"]

_CURATED_TYPES = {
    **{f.name: f.dataType for f in RAW_SCHEMA.fields},
    "family": T.StringType(),
    "launch_year": T.StringType(),
    "event_ts": T.TimestampType(),
    "event_date": T.DateType(),
}

CURATED_SCHEMA = T.StructType(
    [T.StructField(n, _CURATED_TYPES[n], True) for n in CURATED_COLUMNS]
)

SUMMARY_COLUMNS = [
    "fab",
    "chip_type",
    "family",
    "total_tests",
    "yield_pct",
    "avg_measurement",
    "event_date",
]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("fab", T.StringType(), True),
        T.StructField("chip_type", T.StringType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("total_tests", T.LongType(), True),
        T.StructField("yield_pct", T.DoubleType(), True),
        T.StructField("avg_measurement", T.DoubleType(), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)

LANDING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_type(**fields: DataType) -> StructType:
    """Build a ``StructType`` from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


KEY_VALUE_PAIRS = ArrayType(struct_type(key=STRING, value=STRING))

MEASUREMENTS = struct_type(
    station_id=STRING,
    name=STRING,
    value=FLOAT,
    unit=STRING,
    parameter=STRING,
    measure_date=TIMESTAMP,
)
READING_KEY = ("station_id", "parameter", "measure_date")

DAILY_AVERAGES = struct_type(
    station_id=STRING,
    name=STRING,
    day=DATE,
    avg_value=FLOAT,
    unit=STRING,
    parameter=STRING,
)
DAILY_KEY = ("station_id", "name", "day", "unit", "parameter")

SERIES_KEY = ("station_id", "parameter", "unit")

FEED_PAYLOAD = struct_type(
    value=STRING,
    parameter=struct_type(name=STRING, units=STRING),
    period=struct_type(duration=STRING, datetime_from=struct_type(utc=STRING)),
)
FEED_RECORDS = StructType(
    struct_type(record_id=LONG, station_id=STRING, fetched_at=TIMESTAMP).fields
    + FEED_PAYLOAD.fields
)

FEED_PAGES = struct_type(
    page_id=LONG,
    station_id=STRING,
    run_no=INT,
    page=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)

LOCATION_RECORDS = struct_type(
    entry_id=LONG,
    crawl=INT,
    id=LONG,
    name=STRING,
    locality=STRING,
    country_id=INT,
    coordinates=struct_type(latitude=DOUBLE, longitude=DOUBLE),
    sensors=ArrayType(
        struct_type(
            parameter=STRING,
            firmware=STRING,
            first_day=DATE,
            last_day=DATE,
            flags=ArrayType(STRING),
        )
    ),
    tags=ArrayType(STRING),
    attributes=KEY_VALUE_PAIRS,
)

STATION_CHECKPOINTS = struct_type(station_id=STRING, last_date=STRING)

TABLES = {
    "measurements": MEASUREMENTS,
    "daily_averages": DAILY_AVERAGES,
    "feed_records": FEED_RECORDS,
    "feed_pages": FEED_PAGES,
    "location_records": LOCATION_RECORDS,
    "location_patches": struct_type(
        patch_id=LONG,
        location_id=LONG,
        op=STRING,
        attr=STRING,
        from_attr=STRING,
        value=STRING,
    ),
    "station_lines": struct_type(line_id=LONG, list_name=STRING, line=STRING),
    "station_checkpoints": STATION_CHECKPOINTS,
    "checkpoint_files": struct_type(file_id=LONG, saved_at=TIMESTAMP, body=STRING),
    "station_settings": struct_type(
        station_id=STRING,
        name=STRING,
        list_value=ArrayType(STRING),
        map_value=KEY_VALUE_PAIRS,
    ),
    "wanted_localities": struct_type(locality=STRING),
}

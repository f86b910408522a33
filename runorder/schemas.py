"""Typed schemas of the stored tables and of the feed's JSON records.

Integer keys and ranks are BIGINT, instants are TIMESTAMP (UTC), and every
column is nullable because the feed may omit any key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEETINGS = _struct(
    ("meeting_key", LongType()),
    ("meeting_name", StringType()),
    ("meeting_official_name", StringType()),
    ("location", StringType()),
    ("circuit_key", LongType()),
    ("circuit_short_name", StringType()),
    ("country_key", LongType()),
    ("country_code", StringType()),
    ("country_name", StringType()),
    ("date_start", TimestampType()),
    ("gmt_offset", StringType()),
    ("year", LongType()),
)

SESSIONS = _struct(
    ("session_key", LongType()),
    ("meeting_key", LongType()),
    ("session_name", StringType()),
    ("session_type", StringType()),
    ("location", StringType()),
    ("circuit_key", LongType()),
    ("circuit_short_name", StringType()),
    ("country_key", LongType()),
    ("country_code", StringType()),
    ("country_name", StringType()),
    ("date_start", TimestampType()),
    ("date_end", TimestampType()),
    ("gmt_offset", StringType()),
    ("year", LongType()),
)

POSITIONS = _struct(
    ("meeting_key", LongType()),
    ("session_key", LongType()),
    ("driver_number", LongType()),
    ("position", LongType()),
    ("date", TimestampType()),
    ("ingest_seq", LongType()),
)

WEATHER = _struct(
    ("meeting_key", LongType()),
    ("session_key", LongType()),
    ("date", TimestampType()),
    ("air_temperature", DoubleType()),
    ("track_temperature", DoubleType()),
    ("humidity", DoubleType()),
    ("pressure", DoubleType()),
    ("rainfall", LongType()),
    ("wind_direction", LongType()),
    ("wind_speed", DoubleType()),
)

DRIVERS = _struct(
    ("session_key", LongType()),
    ("meeting_key", LongType()),
    ("driver_number", LongType()),
    ("broadcast_name", StringType()),
    ("full_name", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("name_acronym", StringType()),
    ("team_name", StringType()),
    ("team_colour", StringType()),
    ("country_code", StringType()),
)

FEED_RESPONSES = _struct(
    ("fetch_id", LongType()),
    ("endpoint", StringType()),
    ("request_url", StringType()),
    ("query_key", LongType()),
    ("fetched_at", TimestampType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
)

INTERVALS = _struct(
    ("session_key", LongType()),
    ("meeting_key", LongType()),
    ("driver_number", LongType()),
    ("date", TimestampType()),
    ("gap_to_leader", DoubleType()),
    ("laps_behind", LongType()),
    ("gap_to_ahead", DoubleType()),
    ("lap_number", LongType()),
)

ENTRIES = _struct(
    ("session_key", LongType()),
    ("driver_number", LongType()),
    ("driver_id", LongType()),
    ("meeting_key", LongType()),
)

SESSION_DATA = _struct(
    ("location", StringType()),
    ("session_name", StringType()),
    ("meeting_key", LongType()),
    ("session_key", LongType()),
    ("driver_number", LongType()),
    ("position", LongType()),
    ("datetime", TimestampType()),
)

TABLES = {
    "meetings": MEETINGS,
    "sessions": SESSIONS,
    "positions": POSITIONS,
    "weather": WEATHER,
    "drivers": DRIVERS,
    "intervals": INTERVALS,
    "entries": ENTRIES,
    "feed_responses": FEED_RESPONSES,
}


def as_text_record(schema: StructType, keep: tuple[str, ...] = ()) -> StructType:
    """The JSON form of a table's rows: instants arrive as ISO-8601 text.

    Columns named in ``keep`` stay typed; ``ingest_seq`` is not part of a record.
    """
    fields = []
    for f in schema.fields:
        if f.name == "ingest_seq":
            continue
        dtype = StringType() if isinstance(f.dataType, TimestampType) and f.name not in keep else f.dataType
        fields.append(StructField(f.name, dtype, True))
    return StructType(fields)


# Record layouts of the four feed endpoints, with instants as text.
MEETING_RECORD = as_text_record(MEETINGS)
SESSION_RECORD = as_text_record(SESSIONS)
POSITION_RECORD = as_text_record(POSITIONS)
WEATHER_RECORD = as_text_record(WEATHER)

RECORD_SCHEMAS = {
    "meetings": MEETING_RECORD,
    "sessions": SESSION_RECORD,
    "position": POSITION_RECORD,
    "weather": WEATHER_RECORD,
}

# Position records with every field read as text, to check them before typing.
POSITION_RECORD_TEXT = StructType([StructField(f.name, StringType(), True) for f in POSITION_RECORD.fields])

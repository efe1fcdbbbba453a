"""Declared schemas of the raw inputs.

Declaring them (instead of inferring) keeps reads of text formats cheap and
makes type drift in the source fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The taxi trip export, in the export's column order.  Positions matter: the
# tip report takes the pickup from position 1, the payment code from 9 and
# the tip from 13.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.StringType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("ratecode_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocation_id", T.IntegerType()),
    ("dolocation_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]
TRIP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

FLIGHT_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "tail_number",
    "origin_airport", "destination_airport", "scheduled_departure", "departure_delay",
    "air_time", "distance", "diverted", "cancelled", "cancellation_reason",
]

PRODUCT_COLUMNS = [
    "id", "vendor_code", "name", "type", "label", "price", "discount",
    "available_count", "preorder_count",
]

SESSION_COLUMNS = [
    "session_id", "user_type", "platform", "duration", "item_info_events",
    "select_item_events", "make_order_events", "events_per_min", "is_bot",
]

DRIVER_COLUMNS = [
    "driver_id", "age", "sex", "car_class", "driving_experience", "speeding_penalties",
    "parking_penalties", "total_car_accident", "has_car_accident",
]

# One page of the location API: an envelope with paging links and a list of
# location records.  Keys absent from a record read as NULL.
LOCATION_PAGE_SCHEMA = T.StructType([
    T.StructField("info", T.StructType([
        T.StructField("next", T.StringType()),
        T.StructField("prev", T.StringType()),
    ])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("residents", T.ArrayType(T.StringType())),
        T.StructField("url", T.StringType()),
        T.StructField("created", T.StringType()),
    ]))),
])

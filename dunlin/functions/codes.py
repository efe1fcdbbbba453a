"""Code lists of the taxi warehouse and lookups that decode them.

A code list is tiny and fixed, so decoding is a map literal evaluated inside
the generated code of the scan stage: no join, no shuffle, no broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Taxi vendors, keyed by the export's vendor id (a string column).
VENDOR_NAMES = {"1": "Creative Mobile Technologies", "2": "VeriFone Inc"}

# Rate codes of a taxi trip.
RATE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Payment types of a taxi trip.
PAYMENT_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# The three warehouse dimensions, as (table name, id -> name).
TAXI_DIMENSIONS = [
    ("dim_vendor", {int(k): v for k, v in VENDOR_NAMES.items()}),
    ("rates", RATE_NAMES),
    ("payment", PAYMENT_NAMES),
]


def code_map(mapping: dict) -> Column:
    """A map literal of a code list."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def decode(code: Column, mapping: dict) -> Column:
    """Name of a code; NULL for a NULL or unlisted code."""
    return F.try_element_at(code_map(mapping), code)


def decode_strict(code: Column, mapping: dict, what: str) -> Column:
    """Name of a code; fails the job on a code outside the list."""
    name = decode(code, mapping)
    return F.when(name.isNull() & code.isNotNull(),
                  F.raise_error(F.concat(F.lit(f"unknown {what} code: "), code.cast("string")))) \
        .otherwise(name)

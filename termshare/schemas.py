"""Schemas, keys and default term list of the three layers and their inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The tracked search terms, in list order.  List order matters: it is the
# column order of the wide layers and the order of the tie rule that picks
# the latest raw row of a key.
TERMS: tuple[str, ...] = ("vpn", "hack", "cyber", "security", "wifi")

# The term that is ranked after every other term it ties with.
DEMOTED_TERM = "vpn"

LAYERS: tuple[str, ...] = ("raw", "staging", "final")

RAW_KEY = ("geoName", "start_date", "end_date")
STAGING_KEY = ("country", "search_term", "start_date", "end_date")
GROUP_KEY = ("country", "start_date", "end_date")
FINAL_CHECK_KEY = STAGING_KEY + ("rank",)
PARTITION_COLUMN = "start_date"


def wide_fields(terms=TERMS) -> list[StructField]:
    return [StructField(t, LongType()) for t in terms]


def extract_schema(terms=TERMS) -> StructType:
    """One landed extract: a region and one interest column per term."""
    return StructType([StructField("geoName", StringType())] + wide_fields(terms))


def raw_schema(terms=TERMS) -> StructType:
    return StructType(
        [StructField("geoName", StringType())]
        + wide_fields(terms)
        + [
            StructField("start_date", DateType()),
            StructField("end_date", DateType()),
            StructField("batch_date", DateType()),
        ]
    )


STAGING_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("search_term", StringType()),
        StructField("search_term_interest", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
    ]
)

FINAL_SCHEMA = StructType(STAGING_SCHEMA.fields + [StructField("rank", LongType())])


def landing_schema(terms=TERMS) -> StructType:
    """Landed extract files: the requested interval as text, one column per term."""
    return StructType(
        [StructField("file_id", LongType()), StructField("geoName", StringType())]
        + wide_fields(terms)
        + [
            StructField("start_date", StringType()),
            StructField("end_date", StringType()),
            StructField("landed_at", TimestampType()),
        ]
    )


LANDING_SCHEMA = landing_schema()

SEARCH_LOG_SCHEMA = StructType(
    [
        StructField("search_id", LongType()),
        StructField("user_id", LongType()),
        StructField("geo_name", StringType()),
        StructField("query_text", StringType()),
        StructField("searched_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

RUN_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("start_date", StringType()),
        StructField("end_date", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)


def layer_schema(layer: str, terms=TERMS) -> StructType:
    if layer == "raw":
        return raw_schema(terms)
    if layer == "staging":
        return STAGING_SCHEMA
    if layer == "final":
        return FINAL_SCHEMA
    raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")

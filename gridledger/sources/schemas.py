"""Schemas for all inputs: raw tables, lookup tables and feeds of landed API responses."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
SMALL_INTEGER = IntegerType()
DATE = DateType()
INSTANT = TimestampType()
FLAG = BooleanType()

READING_KEY = ("datetime", "production_type", "bidding_zone")
SERIES_KEY = ("bidding_zone", "production_type")
PRICE_KEY = ("datetime", "bidding_zone")
RATE_KEY = ("rate_date", "base", "quote")
INDEX_KEY = ("nace_code", "period")

# Production index measures, in the order they appear in the source documents.
INDEX_MEASURES = (
    "calendar_adj",
    "not_adj",
    "season_adj",
    "trend",
    "mom_pct",
    "yoy_pct",
)


def make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MARKET_RESPONSE_FIELDS = {
    "response_id": INTEGER,
    "run_at": INSTANT,
    "start_date": DATE,
    "end_date": DATE,
    "bidding_zone": TEXT,
    "fetched_at": INSTANT,
}

RAW_TABLE_SCHEMAS = {
    "generation_raw": make_schema(
        datetime=INSTANT,
        production_type=TEXT,
        actual_generation_mw=NUMBER,
        bidding_zone=TEXT,
        ingested_at=INSTANT,
    ),
    "prices_raw": make_schema(
        datetime=INSTANT, price_eur_mwh=NUMBER, bidding_zone=TEXT, ingested_at=INSTANT
    ),
    "fx_rates_raw": make_schema(
        rate_date=DATE, base=TEXT, quote=TEXT, rate=NUMBER, ingested_at=INSTANT
    ),
    "ipi_raw": make_schema(
        nace_code=TEXT,
        period=TEXT,
        **dict.fromkeys(INDEX_MEASURES, NUMBER),
        ingested_at=INSTANT,
    ),
}

LOOKUP_SCHEMAS = {
    "bidding_zones": make_schema(
        bidding_zone=TEXT, zone_name=TEXT, country=TEXT, description=TEXT
    ),
    "production_types": make_schema(
        production_type=TEXT, display_name=TEXT, is_renewable=FLAG
    ),
    "nace_descriptions": make_schema(nace_label=TEXT),
}

FEED_SCHEMAS = {
    "generation_feed": make_schema(
        **_MARKET_RESPONSE_FIELDS,
        headers=ArrayType(make_schema(fuel=TEXT, measure=TEXT)),
        readings=ArrayType(make_schema(datetime=INSTANT, mw=ArrayType(NUMBER))),
    ),
    "price_feed": make_schema(
        **_MARKET_RESPONSE_FIELDS,
        points=ArrayType(make_schema(datetime=INSTANT, price_eur_mwh=NUMBER)),
    ),
    "fx_feed": make_schema(
        response_id=INTEGER,
        endpoint=TEXT,
        base=TEXT,
        quote=TEXT,
        fetched_at=INSTANT,
        body=TEXT,
    ),
    "ipi_feed": make_schema(
        response_id=INTEGER, published_at=INSTANT, fetched_at=INSTANT, body=TEXT
    ),
    "ipi_metadata": make_schema(poll_id=INTEGER, polled_at=INSTANT, body=TEXT),
}

SCHEMAS = RAW_TABLE_SCHEMAS | LOOKUP_SCHEMAS | FEED_SCHEMAS

"""Declared schemas of the landed JSON bodies and of the derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DateType,
    VariantType,
)

# The 17 double-typed fields of a market-list object, in declaration order.
MARKET_DOUBLE_FIELDS = [
    "current_price", "market_cap", "fully_diluted_valuation", "total_volume",
    "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h",
    "market_cap_change_24h", "market_cap_change_percentage_24h",
    "circulating_supply", "total_supply", "max_supply",
    "ath", "ath_change_percentage", "atl", "atl_change_percentage",
]
MARKET_RANK_FIELD = "market_cap_rank"
MARKET_TEXT_FIELDS = ["id", "symbol", "name"]

# The 26 fields declared for a market-list object; anything else is new.
MARKET_DECLARED_FIELDS = [
    "id", "symbol", "name", "image", "current_price", "market_cap",
    "market_cap_rank", "fully_diluted_valuation", "total_volume", "high_24h",
    "low_24h", "price_change_24h", "price_change_percentage_24h",
    "market_cap_change_24h", "market_cap_change_percentage_24h",
    "circulating_supply", "total_supply", "max_supply", "ath",
    "ath_change_percentage", "ath_date", "atl", "atl_change_percentage",
    "atl_date", "roi", "last_updated",
]

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE",
                "allowSingleQuotes": "false"}


def market_body_schema() -> StructType:
    """How a market body is read.

    Text fields are read as variants so a JSON string can be told apart from
    a number; numeric fields are captured as raw text and typed by the strict
    rules in ``quotehouse.functions``; every field accepts any JSON value so
    one odd field never spoils the rest of the object.
    """
    fields = [StructField(name, VariantType()) for name in MARKET_TEXT_FIELDS]
    fields += [StructField(name, StringType())
               for name in MARKET_DOUBLE_FIELDS + [MARKET_RANK_FIELD]]
    fields += [
        StructField("roi", StringType()),
        StructField("last_updated", StringType()),
        StructField("tags", VariantType()),
        StructField("price_change_percentage_1h_in_currency", VariantType()),
    ]
    return StructType(fields)


ROI_SCHEMA = StructType([
    StructField("times", StringType()),
    StructField("currency", VariantType()),
    StructField("percentage", StringType()),
])


def doc_body_schema() -> StructType:
    """How a detail document is read: only the fields the metadata table keeps."""
    return StructType([
        StructField("id", VariantType()),
        StructField("symbol", VariantType()),
        StructField("name", VariantType()),
        StructField("categories", VariantType()),
        StructField("market_cap_rank", StringType()),
        StructField("market_data", StringType()),
        StructField("last_updated", StringType()),
    ])


MARKET_DATA_SCHEMA = StructType([
    StructField("circulating_supply", StringType()),
    StructField("total_supply", StringType()),
    StructField("max_supply", StringType()),
    StructField(CORRUPT, StringType()),
])

# Landed market rows.
MARKET_ROWS = (StructType().add("pull_id", "long").add("page", "integer").add("position", "integer")
               .add("landed_at", "timestamp").add("snapshot_date", "string").add("body", "string"))
COIN_DOCS = (StructType().add("doc_id", "long").add("pull_id", "long").add("requested_id", "string")
             .add("fetched_at", "timestamp").add("snapshot_date", "string").add("http_status", "integer")
             .add("body", "string"))

# Columns of the raw market table kept by the merge, in order.
RAW_MARKET_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("snapshot_date", DateType()),
    StructField("pull_id", LongType()),
    StructField("current_price", DoubleType()),
    StructField("market_cap", DoubleType()),
    StructField("market_cap_rank", LongType()),
    StructField("total_volume", DoubleType()),
    StructField("circulating_supply", DoubleType()),
    StructField("price_change_percentage_24h", DoubleType()),
    StructField("last_updated", TimestampType()),
])
RAW_MARKET_COLUMNS = RAW_MARKET_SCHEMA.fieldNames()

FACT_SCHEMA = StructType([
    StructField("coin_id", StringType()),
    StructField("snapshot_date", DateType()),
    StructField("price_usd", DoubleType()),
    StructField("market_cap", DoubleType()),
    StructField("total_volume", DoubleType()),
    StructField("price_change_pct_24h", DoubleType()),
    StructField("market_cap_rank", LongType()),
    StructField("circulating_supply", DoubleType()),
    StructField("last_updated", TimestampType()),
])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

HISTORY_SCHEMA = StructType([
    StructField("coin_id", StringType()),
    StructField("symbol", StringType()),
    StructField("name", StringType()),
    StructField("categories", ArrayType(StringType())),
    StructField("max_supply", DoubleType()),
    StructField("last_updated", TimestampType()),
    StructField("market_cap_rank", LongType()),
    StructField("market_cap_rank_bucket", StringType()),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
])
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()

# Attributes whose change opens a new version of an asset.
CHECKED_COLUMNS = ["symbol", "name", "categories", "max_supply", "market_cap_rank_bucket"]

STAGED_METADATA_COLUMNS = ["coin_id", "symbol", "name", "categories", "max_supply", "last_updated"]
ENRICHED_COLUMNS = STAGED_METADATA_COLUMNS + ["market_cap_rank", "market_cap_rank_bucket"]

# Source rows of snapshot runs: the enriched metadata of each run.
RUN_SOURCE_SCHEMA = StructType([
    StructField("run_day", DateType()),
    StructField("run_ts", TimestampType()),
    *[HISTORY_SCHEMA[c] for c in ENRICHED_COLUMNS],
])

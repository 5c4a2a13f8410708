"""Schemas and readers for the input tables, each stored as one Parquet file or folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from signyard.sources.folders import Folder

# Schema of a cleaned site, as expected by the listing and profile jobs.
SITE_SCHEMA = """
    billboard_id string, lat double, lon double, width_ft double, height_ft double,
    frequency_per_minute bigint, quantity bigint,
    base_rate_per_month double, card_rate_per_month double,
    base_rate_per_unit double, card_rate_per_unit double,
    city string, area string, district string, location string, locality string,
    format_type string, lighting_type string, image_urls string
"""
SITE_TYPES = dict(column.split() for column in SITE_SCHEMA.split(","))
SITE_COLUMNS = tuple(SITE_TYPES)

# Canonical column names that vendor headers are mapped to. All hold raw, unparsed strings.
RAW_COLUMNS = (
    "billboard_id",
    "latitude",
    "longitude",
    "coordinates",
    "width_ft",
    "height_ft",
    "dimensions",
    "quantity",
    "frequency_per_minute",
    "format_type",
    "lighting_type",
    "minimal_price",
    "base_rate_per_month",
    "card_rate_per_month",
    "city",
    "district",
    "area",
    "locality",
    "location",
    "image_urls",
)

SCHEMAS = {
    "site_rows": (
        "row_id bigint, upload_id bigint, vendor_id bigint, file_name string, "
        "uploaded_at timestamp, " + ", ".join(f"{name} string" for name in RAW_COLUMNS)
    ),
    "vendor_files": (
        "file_id bigint, vendor_id bigint, original_filename string, uploaded_at timestamp, "
        "content binary, mapping_spec string"
    ),
    "target_fields": (
        "field_pos int, field string, aliases array<string>, required boolean, "
        "stand_in string, waivable boolean"
    ),
    "site_inventory": f"row_id bigint, sheet_id bigint, received_at timestamp, {SITE_SCHEMA}",
    "category_entries": "entry_id bigint, name string, category_id string, saved_at timestamp",
    "geocoder_replies": (
        "reply_id bigint, lat double, lon double, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "places": (
        "place_id bigint, name string, kind string, lat double, lon double, "
        "street string, area string, city string"
    ),
    "profile_replies": (
        "sheet_id bigint, batch_num bigint, attempt int, received_at timestamp, "
        "http_status int, body string"
    ),
    "profile_store": (
        "billboard_id string, profile string, computed_at timestamp, market_id string, "
        "organization_id string, synced_at timestamp"
    ),
    "listings": "id string, source_iid string, organization_id string, created_at timestamp",
    "run_history": (
        "run_id bigint, parent_run_id bigint, name string, state_name string, "
        "start_time timestamp, end_time timestamp, exit_code int"
    ),
    "log_lines": "run_id bigint, line_no bigint, ts timestamp, line string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with its actual schema; a declared one would fill missing columns with nulls."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of bounded size."""
    path = get_table_path(data_dir, table_name)
    if not Folder(spark, path).is_directory():
        # The file source requires a directory or glob, so match a single file with a glob.
        path = get_table_path(data_dir, f"{{{table_name}}}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    return spark.range(0).selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")


def estimate_source_sizes(df: DataFrame) -> list[int]:
    """Estimate the size in bytes of each query plan source. Spark reports a huge value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    ]


def require_columns(
    columns: Collection[str], required: Collection[str], operation: str
) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"Cannot {operation}: missing columns {', '.join(missing)}")

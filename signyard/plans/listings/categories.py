"""Map site formats to marketplace categories and report formats that have no mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions import ColumnOrName
from signyard.functions.text import SPACE, has_text, null_as_empty, squeeze, strip
from signyard.operators.groups import is_broadcastable, salted_lookup
from signyard.operators.ordered import with_row_number
from signyard.operators.spelling import edit_distance_join

MAX_EDIT_DISTANCE = 2
IS_UNKNOWN_FORMAT = "category_id IS NULL AND format_type <> ''"


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and remove whitespace and underscores, which users enter inconsistently."""
    return F.regexp_replace(F.lower(name), f"[{SPACE}_]+", "")


def _raw_format() -> Column:
    # Spreadsheet tools export an empty cell as the string 'nan'.
    return F.expr("nullif(format_type, 'nan')")


def format_key() -> Column:
    """Return the normalized join key for ``format_type``, or '' if the format is missing."""
    return null_as_empty(normalize_name(_raw_format()))


def with_clean_format(sites: DataFrame) -> DataFrame:
    """Join the words of ``format_type`` with underscores (null becomes ''); add ``format_key``."""
    clean_format = squeeze(_raw_format(), "_")
    return sites.withColumns({"format_type": clean_format, "format_key": format_key()})


def _get_latest_category_ids(entries: DataFrame) -> DataFrame:
    """Return the latest non-blank category id, first entry id and save count for each name."""
    trimmed = _as_entries(entries).withColumn("category_id", strip("category_id"))
    return (
        trimmed.filter(has_text("category_id"))
        .groupBy("name")
        .agg(
            F.max_by("category_id", "entry_id").alias("category_id"),
            F.min("entry_id").alias("first_entry"),
            F.sum("saves").alias("saves"),
        )
    )


def _as_entries(df: DataFrame) -> DataFrame:
    """Convert raw entries or ``build_category_map`` output to a common entry schema."""
    if "entry_id" in df.columns:
        return df.withColumn("saves", F.lit(1))
    return df.withColumnRenamed("seq", "entry_id")


def build_category_map(entries: DataFrame) -> DataFrame:
    """Build the map from all entries. Updating a name's id preserves its position (``seq``)."""
    numbered = with_row_number(
        _get_latest_category_ids(entries), [], "first_entry", "seq"
    )
    return numbered.select("name", "category_id", "seq", "saves")


def update_category_map(current_map: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Upsert new entries into a map produced by ``build_category_map``."""
    updates = build_category_map(new_entries).withColumn(
        "seq", F.col("seq") + current_map.count()
    )
    return build_category_map(current_map.unionByName(updates))


def categories_by_key(entries: DataFrame) -> DataFrame:
    """Deduplicate categories by ``format_key``, keeping the most recently added name."""
    latest = F.max(F.struct("first_entry", "name", "category_id")).alias("last")
    deduplicated = (
        _get_latest_category_ids(entries)
        .groupBy(normalize_name("name").alias("format_key"))
        .agg(latest)
    )
    return deduplicated.select("format_key", "last.*")


def with_category(sites: DataFrame, entries: DataFrame) -> DataFrame:
    """Clean each site's format and add its ``category_id``, or null if the format is unmapped."""
    categories = categories_by_key(entries).select("format_key", "category_id")
    if is_broadcastable(entries):
        return with_clean_format(sites).join(
            F.broadcast(categories), "format_key", "left"
        )
    return salted_lookup(
        with_clean_format(sites), categories, ["format_key"], ["row_id"]
    )


def find_unknown_formats(categorized: DataFrame) -> DataFrame:
    """Count sites by sheet and format for the formats that have no category."""
    unmatched_sites = categorized.filter(IS_UNKNOWN_FORMAT)
    return unmatched_sites.groupBy("sheet_id", "format_type").agg(
        F.count("*").alias("sites")
    )


def find_closest_categories(
    unknown_formats: DataFrame, entries: DataFrame
) -> DataFrame:
    """Match each format from ``find_unknown_formats`` to the closest category by edit distance."""
    formats = (
        unknown_formats.groupBy("format_type")
        .agg(F.count("*").alias("sheets"), F.sum("sites").alias("sites"))
        .withColumn("text", normalize_name("format_type"))
    )
    categories = categories_by_key(entries).withColumnRenamed("format_key", "known")
    best_match = F.expr(
        "max_by(struct(name AS suggested_name, category_id, distance), (-distance, first_entry))"
    )
    suggestions = (
        edit_distance_join(formats, categories, MAX_EDIT_DISTANCE)
        .join(categories, "known")
        .groupBy("text")
        .agg(best_match.alias("closest"))
    )
    joined = formats.join(suggestions, "text", "left")
    return joined.select("format_type", "sheets", "sites", "closest.*")

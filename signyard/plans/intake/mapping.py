"""Apply each file's mapping spec: rename columns simultaneously, then add constants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions import ColumnOrName
from signyard.functions.documents import parse_object_lenient, deduplicate_map_keys
from signyard.functions.numbers import number
from signyard.operators.barrier import with_columns_barrier
from signyard.sources.tables import RAW_COLUMNS
from signyard.sources.vendor_files import extract_named_cells

SPEC_SCHEMA = (
    "rename_mapping map<string,string>, static_mapping map<string,string>, "
    "keep_columns array<string>"
)
# Columns that are parsed strictly as numbers when exporting mapped data.
NUMERIC_EXPORT_COLUMNS = (
    "width_ft",
    "height_ft",
    "base_rate_per_month",
    "card_rate_per_month",
    "base_rate_per_unit",
    "card_rate_per_unit",
)

# Headers after renaming. Duplicates and unmapped headers shadowed by a rename become null.
_RENAMED_HEADERS_EXPR = """
    transform(headers, (header, index) -> CASE
        WHEN array_position(headers, header) <= index THEN NULL
        WHEN map_contains_key(renames, header) THEN renames[header]
        WHEN NOT array_contains(map_values(renames), header) THEN header
    END)
"""
_PROBLEM_EXPR = """
    CASE
        WHEN unreadable IS NOT NULL THEN 'unreadable: ' || unreadable
        WHEN mapping_spec IS NULL THEN 'no mapping spec'
        WHEN spec IS NULL THEN 'mapping spec is not a JSON object'
        WHEN size(array_distinct(map_values(renames))) < size(renames)
            THEN 'two columns are mapped to one field'
    END
"""


def with_spec(chunks: DataFrame) -> DataFrame:
    """Resolve ``mapping_spec`` against the headers of opened files.

    Adds ``spec`` (null if invalid), ``renames`` (those whose source column exists),
    ``constants``, ``mapped_fields``, and ``problem``, which is null if the file can be mapped.
    """
    parsed = with_columns_barrier(
        chunks, spec=parse_object_lenient("mapping_spec", SPEC_SCHEMA)
    )
    renames = F.map_filter(
        deduplicate_map_keys(F.col("spec.rename_mapping")),
        lambda source, target: target.isNotNull() & F.array_contains("headers", source),
    )
    constants = deduplicate_map_keys(
        F.expr("if(unreadable IS NULL, spec.static_mapping, NULL)")
    )
    return with_columns_barrier(
        parsed, renames=renames, constants=constants
    ).withColumns(
        {
            "mapped_fields": F.array_union(
                F.map_values("renames"), F.map_keys("constants")
            ),
            "problem": F.expr(_PROBLEM_EXPR),
        }
    )


def file_problems(chunks: DataFrame) -> DataFrame:
    """Return the files that cannot be mapped, with the reason for each."""
    invalid_files = chunks.filter("chunk_no = 0 AND problem IS NOT NULL")
    return invalid_files.select("file_id", "original_filename", "problem")


def apply_specs(chunks_with_spec: DataFrame) -> DataFrame:
    """Filter to mappable chunks and add ``column_names`` according to each spec.

    Constants are prepended, so they take precedence over source columns of the same name.
    """
    column_names = F.expr(f"map_keys(constants) || {_RENAMED_HEADERS_EXPR}")
    return with_columns_barrier(
        chunks_with_spec.filter("problem IS NULL"), column_names=column_names
    )


def to_standard_records(
    mapped: DataFrame,
    keep: Sequence[Column | str] = ("file_id",),
    fallback_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract records from mapped chunks into the standard raw columns, with values unchanged."""
    sources = {name: [name] for name in RAW_COLUMNS}
    for name, fallback in (fallback_columns or {}).items():
        sources[name].append(fallback)
    return extract_named_cells(mapped, sources, keep, F.map_values("constants"))


def column_positions_by_name(names: ColumnOrName) -> Column:
    """Build an ordered map from each of ``names`` to its zero-based index in ``column_names``."""
    positions = F.transform(
        names, lambda name: F.array_position("column_names", name) - 1
    )
    return F.map_from_arrays(names, positions.cast("array<int>"))


def cells_by_name(positions_col: str) -> Column:
    """Map column names to a record's cell values, given a ``column_positions_by_name`` column."""
    return F.transform_values(
        positions_col, lambda _, position: F.get("cells", position)
    )


def extract_mapped_values(mapped: DataFrame) -> DataFrame:
    """Extract each record's mapped columns, including custom ones, into the ``fields`` map.

    Dimensions and rates that fail strict numeric parsing become null, which shows reviewers the
    values that cleaning will have to infer.
    """
    keep = [
        "file_id",
        "original_filename",
        column_positions_by_name("mapped_fields").alias("slots"),
    ]

    def coerce_numeric(name: Column, value: Column) -> Column:
        is_numeric = name.isin(*NUMERIC_EXPORT_COLUMNS)
        return F.when(is_numeric, number(value).cast("string")).otherwise(value)

    fields = F.transform_values(cells_by_name("slots"), coerce_numeric)
    return extract_named_cells(mapped, {}, keep, F.map_values("constants")).select(
        "file_id", "original_filename", "row_no", fields.alias("fields")
    )

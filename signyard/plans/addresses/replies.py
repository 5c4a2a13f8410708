"""Parse geocoder responses into one address per point and join them to inventory rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.documents import parse_object_lenient
from signyard.functions.text import empty_as_null
from signyard.operators.barrier import with_columns_barrier
from signyard.operators.groups import salted_lookup

POINT_COLUMNS = ["lat", "lon"]
ADDRESS_PARTS = ("formatted", "city", "area", "street")
BODY_SCHEMA = """
    status string,
    results array<struct<
        formatted_address string,
        address_components array<struct<long_name string, types array<string>>>>>
"""
# Geocoder component types for each address field. A component maps to the first matching field.
ADDRESS_COMPONENT_TYPES = {
    "city": ["locality"],
    "area": ["sublocality", "neighborhood"],
    "street": ["route"],
}

# An address table, or a function that returns one for the given sites.
type Addresses = DataFrame | Callable[[DataFrame], DataFrame]


def parse_geocode_responses(replies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``http_status`` and ``body`` into a ``found`` flag and the first result's address."""
    document = F.when(
        F.col("http_status") == 200, parse_object_lenient("body", BODY_SCHEMA)
    )
    when_clauses = " ".join(
        f"WHEN array_contains(part.types, '{component_type}') THEN '{field}'"
        for field, component_types in ADDRESS_COMPONENT_TYPES.items()
        for component_type in component_types
    )
    last_component_exprs = (
        f"try_element_at(filter(result.address_components, part -> CASE {when_clauses} END = '{field}'), "
        f"-1).long_name AS {field}"
        for field in ADDRESS_COMPONENT_TYPES
    )
    return (
        with_columns_barrier(replies, document=document)
        .selectExpr(
            *passthrough_cols,
            "(document.status = 'OK' AND size(document.results) > 0) IS TRUE AS found",
            "if(document.status = 'OK', get(document.results, 0), NULL) AS result",
        )
        .selectExpr(
            *passthrough_cols,
            "found",
            "result.formatted_address AS formatted",
            *last_component_exprs,
        )
    )


def address_table(replies: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Return each point's address from its latest response, even if that lookup failed.

    If ``sites`` is given, only the responses for their points are parsed.
    """
    if sites is not None:
        points = sites.select(*POINT_COLUMNS).distinct()
        replies = salted_lookup(
            replies, points, POINT_COLUMNS, ["reply_id"], "left_semi"
        )
    latest = F.expr(
        "max_by(struct(http_status, body), struct(fetched_at, reply_id)) AS latest"
    )
    return parse_geocode_responses(
        replies.groupBy(*POINT_COLUMNS).agg(latest).select(*POINT_COLUMNS, "latest.*"),
        *POINT_COLUMNS,
    )


def resolve_addresses(sites: DataFrame, addresses: Addresses) -> DataFrame:
    """Return the address table for the sites, calling ``addresses`` if it is a function."""
    return addresses(sites) if callable(addresses) else addresses


def with_addresses(sites: DataFrame, addresses: Addresses) -> DataFrame:
    """Add ``google_location`` and ``street``, and prefer the geocoded city and area.

    If there is no geocoded street, ``street`` falls back to the site's original area.
    """
    column_aliases = {part: f"_{part}" for part in ADDRESS_PARTS}
    lookup_df = (
        resolve_addresses(sites, addresses)
        .select(*POINT_COLUMNS, *column_aliases)
        .withColumnsRenamed(column_aliases)
    )
    return (
        salted_lookup(sites, lookup_df, POINT_COLUMNS, ["sheet_id", "row_id"])
        .withColumns(
            {
                "google_location": F.col("_formatted"),
                "city": F.coalesce(empty_as_null("_city"), "city"),
                "area": F.coalesce(empty_as_null("_area"), "area"),
                "street": F.coalesce(empty_as_null("_street"), "area"),
            }
        )
        .drop(*column_aliases.values())
    )

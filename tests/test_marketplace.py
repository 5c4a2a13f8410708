"""Tests for listing imports against hand-computed expected results."""

import pytest

from signyard.plans.listings import marketplace
from signyard.plans.listings.builder import LISTING_COLUMNS
from signyard.plans.listings.queries import import_listings
from signyard.plans.profiles.queries import AS_OF
from signyard.sources.published import Published
from tests.support import (
    assert_same_rows,
    append_to_tables,
    minutes_after_start,
    collect_rows,
    values,
)


def test_import_upserts_each_site_once_and_is_idempotent(spark, tmp_path):
    offers = [
        (1, "A", 5),
        (1, "A", 5),
        (2, "A", 0),
        (2, "a ", 0),
        (2, "", 0),
        (2, None, 0),
    ]
    site = {"lat": 1.0, "lon": 2.0, "format_type": "Pole"}
    inventory = [
        {
            "row_id": row_id,
            "sheet_id": sheet_id,
            "billboard_id": billboard_id,
            "received_at": minutes_after_start(minute),
            **site,
        }
        for row_id, (sheet_id, billboard_id, minute) in enumerate(
            [*offers, (3, "B", 9)], start=1
        )
    ]
    inventory[-1]["format_type"] = "Blimp"
    existing_listings = [
        ("L10", "A", "old"),
        ("L9", "A", ""),
        ("M", "B", "other"),
        ("N", "", None),
    ]
    columns = ("id", "source_iid", "organization_id")
    input_dir = append_to_tables(
        tmp_path / "in",
        site_inventory=inventory,
        geocoder_replies=[],
        category_entries=[{"entry_id": 1, "name": "Pole", "category_id": "p"}],
        listings=[
            dict(zip(columns, listing), created_at=minutes_after_start(0))
            for listing in existing_listings
        ],
    )
    result_df = import_listings(spark, input_dir, tmp_path)
    assert values(
        result_df, "id", "action", "organization_id", "created_at", "row_id"
    ) == {
        "L10": ("kept", "old", minutes_after_start(0), None),
        "L9": ("updated", "", minutes_after_start(0), 2),
        "M": ("kept", "other", minutes_after_start(0), None),
        "N": ("kept", None, minutes_after_start(0), None),
        "import-4": ("inserted", "org-1", AS_OF, 4),
    }
    marketplace_output, export_output = (
        Published(spark, tmp_path / name) for name in ("marketplace", "export")
    )
    first_import_rows = collect_rows(marketplace_output.read("listings"))
    assert first_import_rows[0].keys() == {"id", "created_at", *LISTING_COLUMNS}
    assert values(marketplace_output.read("without_id"), "row_id", "sheet_id") == {
        5: 2,
        6: 2,
    }
    assert values(
        export_output.read("missing_categories"), "format_type", "sheet_id"
    ) == {"Blimp": 3}

    import_listings(spark, input_dir, tmp_path, as_of=minutes_after_start(1))
    conflicting_df = (
        export_output.read("listings")
        .filter("row_id = 4")
        .replace("a ", "new", "source_iid")
    )
    with pytest.raises(ValueError, match="import-4 already belongs"):
        marketplace.upsert_offers(
            result_df,
            conflicting_df.selectExpr("*", "0 AS received_at"),
            marketplace_output.path,
        )
    assert_same_rows(marketplace_output.read("listings"), first_import_rows)

"""Tests for listing text, default values and export filtering."""

import re
from pathlib import Path

import pytest

from signyard.plans.addresses.cache import CACHE_SCHEMA
from signyard.plans.intake.queries import read_listing_sheets
from signyard.plans.listings import builder, queries
from signyard.sources.published import Published
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    append_to_tables,
    make_df,
    collect_rows,
    read_sample_rows,
    run_reference_sql,
    values,
)
from tests.vendor_model import make_vendor_file

CATEGORIES = [{"entry_id": 1, "name": "digital ooh", "category_id": " c1 "}]


def test_only_sheets_with_known_categories_are_exported(spark, tmp_path):
    site = {
        "format_type": "Digital_OOH",
        "location": " MG  Road",
        "city": "Pune",
        "width_ft": 20.0,
    }
    site |= {"base_rate_per_unit": 1234567.9, "lighting_type": "Fl"}
    inventory = [
        {"row_id": 1, "sheet_id": 1, **site},
        {"row_id": 2, "sheet_id": 2, **site},
        {"row_id": 3, "sheet_id": 2, "format_type": "Wall  Wrap"},
    ]
    input_dir = append_to_tables(
        tmp_path / "in",
        site_inventory=inventory,
        category_entries=CATEGORIES,
        geocoder_replies=[],
    )
    listings_df = queries.build_listings(
        spark, input_dir, tmp_path / "out", "acme", "sam"
    )
    assert values(listings_df, "row_id", "exported") == {1: True, 2: False, 3: False}

    output = Published(spark, tmp_path / "out")
    [listing] = read_csv_rows(Path(output.current()).glob("csv/*.csv"))
    assert len(listing) == 35 and list(listing) == listings_df.columns[3:]
    assert [listing[name] for name in list(listing)[:5]] == [
        "acme",
        "sam",
        "",
        "c1",
        "FL",
    ]
    assert listing["title"] == "Digital ooh in MG Road, Pune (20.0x0.0 ft)"
    assert listing["description"] == (
        "Frontlit Digital ooh located at MG Road, Pune. "
        "This unit measures 20.0x0.0 ft and is available at ₹1,234,567 per month."
    )
    assert list(map(tuple, output.read("missing_categories").collect())) == [
        (2, "Wall_Wrap", 1)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_category_assignment_matches_reference_without_broadcast(spark, awkward_dir):
    categorized_df = queries.assign_categories(spark, awkward_dir)
    assert_same_rows(
        categorized_df, run_reference_sql("assign_categories", awkward_dir)
    )


def test_coordinates_are_the_only_required_columns(spark):
    schema = "sheet_id long, row_id long, lat double, lon double"
    minimal_df = make_df(spark, schema, [{"sheet_id": 1, "row_id": 1}])
    seller = builder.Seller("o", "p")
    builder_args = (
        make_df(spark, CACHE_SCHEMA, []),
        make_df(spark, "category_entries", []),
        seller,
    )
    [listing] = collect_rows(builder.to_listings(minimal_df, *builder_args))
    checked_cols = (
        "exported",
        "source_iid",
        "quantity",
        "base_rate_per_unit",
        "width",
        "lighting_type",
    )
    assert [listing[name] for name in checked_cols] == [True, "", 1, 0, None, "NL"]
    with pytest.raises(ValueError, match="missing columns lon"):
        builder.to_listings(minimal_df.drop("lon"), *builder_args)


def test_listings_from_raw_rows_match_listings_from_clean_inventory(
    spark, data_dir, tmp_path
):
    clean_rows = [
        {**row, "sheet_id": row["upload_id"]}
        for row in run_reference_sql("clean_inventory", data_dir)
    ]
    lookups = {
        name: read_sample_rows(data_dir, name)
        for name in ("geocoder_replies", "category_entries")
    }
    expected = run_reference_sql(
        "build_listings",
        append_to_tables(tmp_path / "in", site_inventory=clean_rows, **lookups),
    )
    listings_df = queries.raw_rows_to_listings(spark, data_dir, tmp_path / "out")

    def normalize_row(row):
        title = re.sub(
            r"-?\d+\.\d+", lambda match: f"{float(match[0]):z.6f}", row["title"]
        )
        row = {"upload_id": row.get("sheet_id"), **row, "title": title}
        return {name: row[name] for name in listings_df.columns}

    assert_same_rows(
        list(map(normalize_row, collect_rows(listings_df))),
        list(map(normalize_row, expected)),
    )
    metrics_df = Published(spark, tmp_path / "out").read("cleaning_metrics")
    assert_same_rows(metrics_df, run_reference_sql("cleaning_metrics", data_dir))


def test_every_record_of_a_valid_file_becomes_a_listing(spark, data_dir, tmp_path):
    listings_df = queries.sheet_files_to_listings(spark, data_dir, tmp_path)
    rejected_df = Published(spark, tmp_path).read("refused_files")
    sheets_df = read_listing_sheets(spark, data_dir).join(
        rejected_df, "file_id", "left_anti"
    )
    renamed_df = listings_df.withColumnsRenamed(
        {"width": "width_ft", "height": "height_ft"}
    )
    assert_same_rows(renamed_df.select(sheets_df.columns), sheets_df)
    assert listings_df.filter("title IS NULL OR description IS NULL").isEmpty()


def test_raw_files_and_sheets_without_ids_are_rejected(spark, tmp_path):
    longitude_first_csv = 'billboard_id,coordinates\nRaw,"77.6, 12.9"'
    files = [
        make_vendor_file(
            1, longitude_first_csv, {"rename_mapping": {"coordinates": "coordinates"}}
        ),
        make_vendor_file(2, 'Code,coordinates\nUnmapped,"77.6, 12.9"'),
        make_vendor_file(3, 'Billboard_ID,Coordinates\nSheet,"12.9, 77.6"'),
    ]
    input_dir = append_to_tables(
        tmp_path / "in", vendor_files=files, category_entries=[], geocoder_replies=[]
    )
    queries.sheet_files_to_listings(spark, input_dir, tmp_path / "out")
    output = Published(spark, tmp_path / "out")
    [listing] = read_csv_rows(Path(output.current()).glob("csv/*.csv"))
    assert (listing["source_iid"], listing["lat"], listing["lon"]) == (
        "Sheet",
        "12.9",
        "77.6",
    )
    assert values(output.read("refused_files"), "file_id", "problem") == {
        1: "a vendor file with a mapping spec: clean it first",
        2: "missing columns: billboard_id",
    }

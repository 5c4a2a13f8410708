"""Test duplicate detection on hand-computed cases."""

import pytest

from signyard.plans.duplicates import identities, nearby
from tests.support import make_df, values

# 20 metres in degrees of latitude.
STEP_DEGREES = 20 / 111_194.93


@pytest.fixture
def poles(spark):
    """Return rows for three poles 20 metres apart, plus similar rows that must not cluster."""
    pole = {"format_type": "Pole Kiosk", "lon": 180.0}
    rows = [
        {
            **pole,
            "sheet_id": 1,
            "billboard_id": "a",
            "lat": 10.0,
            "base_rate_per_month": 900.0,
        },
        {
            **pole,
            "sheet_id": 2,
            "billboard_id": "b",
            "lat": 10 + STEP_DEGREES,
            "lon": -180.0,
        },
        {
            **pole,
            "sheet_id": 2,
            "lat": 10 + 2 * STEP_DEGREES,
            "base_rate_per_month": 700.0,
        },
        {
            **pole,
            "sheet_id": 3,
            "billboard_id": "a",
            "lat": 10.0,
            "base_rate_per_month": 0.0,
        },
        {**pole, "sheet_id": 4, "lat": 10.0, "format_type": "Gantry"},
        *(
            {**pole, "sheet_id": sheet_id, "lat": 0.0, "lon": 0.0}
            for sheet_id in (5, 6)
        ),
    ]
    return make_df(
        spark, "site_inventory", [{"row_id": n, **row} for n, row in enumerate(rows)]
    )


def test_near_duplicates_require_different_sheets_and_ids(poles):
    pairs = (
        nearby.near_duplicates(poles)
        .select("row_id_a", "row_id_b", "distance_m")
        .collect()
    )
    assert sorted(pairs) == [(0, 1, pytest.approx(20)), (1, 3, pytest.approx(20))]


def test_adjacent_poles_cluster_into_one_installation(poles):
    clusters_df = nearby.cluster_installations(poles)
    assert values(clusters_df, *clusters_df.columns) == {
        **dict.fromkeys(range(4), (0, 4, 3, 2)),
        **{singleton_id: (singleton_id, 1, 1, None) for singleton_id in (4, 5, 6)},
    }


def test_colocated_rows_with_same_id_or_sheet_are_not_compared(spark):
    same_id_exprs = "id AS sheet_id", "'same' AS billboard_id", "1D AS lat"
    same_sheet_exprs = "0L AS sheet_id", "string(id) AS billboard_id", "2D AS lat"
    common_exprs = (
        "id AS row_id",
        "3D AS lon",
        "'x' AS format_type",
        "1D AS base_rate_per_month",
    )
    sites_df = spark.range(200_000).selectExpr(*common_exprs, *same_id_exprs)
    sites_df = sites_df.union(
        spark.range(-200_000, 0).selectExpr(*common_exprs, *same_sheet_exprs)
    )
    assert nearby.near_duplicates(sites_df).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_pairs_in_dense_area(spark):
    site_exprs = (
        "id AS row_id",
        "id AS sheet_id",
        "string(id) AS billboard_id",
        "'x' AS format_type",
    )
    dense_df = spark.range(600).selectExpr(
        *site_exprs, "1 + id * 1e-8 AS lat", "2D AS lon"
    )
    assert nearby.near_duplicates(dense_df).count() == 600 * 599 // 2


def test_clusters_sites_by_shared_photo_ignoring_placeholders(spark):
    photos = {
        "a": "http://1",
        "b": "http://1, http://2",
        "c": "http://2",
        "d": "",
        "e": "none",
    }
    rows = [
        {"row_id": n, "vendor_id": n % 2, "file_name": "f", "billboard_id": site_id}
        | {"image_urls": f"{photos[site_id]},http://placeholder"}
        for n, site_id in enumerate(photos)
    ]
    clusters_df = identities.cluster_sites_by_photo(
        make_df(spark, "site_rows", rows), max_sites_per_photo=4
    )
    assert values(
        clusters_df, "billboard_id", "group_id", "group_size", "vendor_count"
    ) == {
        **dict.fromkeys("abc", (0, 3, 2)),
        "d": (3, 1, 1),
        "e": (4, 1, 1),
    }

"""The catalogue is the same regardless of upload batching, order or duplication."""

import re

from signyard.plans.catalogue import queries
from tests.support import (
    assert_same_rows,
    append_to_tables,
    minutes_after_start,
    collect_rows,
    read_sample_rows,
    run_reference_sql,
)


def test_handles_late_and_duplicate_uploads(spark, awkward_dir, tmp_path):
    rows = read_sample_rows(awkward_dir, "site_rows")
    for batch_index, buckets in enumerate([{2}, {0}, {1, 2}]):
        batch = [row for row in rows if row["upload_id"] % 3 in buckets]
        data_dir = append_to_tables(tmp_path / f"in{batch_index}", site_rows=batch)
        catalogue = queries.current_catalogue(spark, data_dir, tmp_path / "out")
    assert_same_rows(catalogue, run_reference_sql("current_catalogue", awkward_dir))


def test_fully_superseded_batch_is_not_reread(spark, tmp_path):
    site = {
        "vendor_id": 1,
        "billboard_id": "S",
        "coordinates": "2,1",
        "image_urls": "x",
    }
    for n, file_name in enumerate("aba"):
        row = {
            **site,
            "file_name": file_name,
            "row_id": n,
            "upload_id": n,
            "uploaded_at": minutes_after_start(n),
        }
        data_dir = append_to_tables(tmp_path / f"in{n}", site_rows=[row])
        catalogue = queries.current_catalogue(spark, data_dir, tmp_path / "out")
    assert sorted(row["upload_id"] for row in collect_rows(catalogue)) == [1, 2]
    scanned_batches = re.findall(r"/sites/(\d+)-", " ".join(catalogue.inputFiles()))
    assert set(map(int, scanned_batches)) == {2, 3}


def test_rate_period_ends_on_rate_change_or_site_rejection(spark, tmp_path):
    site = {"vendor_id": 1, "file_name": "a", "billboard_id": "S", "coordinates": "2,1"}
    offers = [
        ("100", "x"),
        ("100", "x"),
        ("100", None),
        ("100", "x"),
        ("120", "x"),
        ("120", "x"),
    ]
    rows = [
        {**site, "row_id": n, "upload_id": 9 - n, "uploaded_at": minutes_after_start(n)}
        | {"minimal_price": price, "image_urls": image}
        for n, (price, image) in enumerate(offers)
    ]
    periods = queries.site_rate_history(
        spark, append_to_tables(tmp_path, site_rows=rows)
    )
    assert [
        tuple(row.values())[4:] for row in collect_rows(periods.orderBy("valid_from"))
    ] == [
        (100, minutes_after_start(0), minutes_after_start(2), 2),
        (100, minutes_after_start(3), minutes_after_start(4), 1),
        (120, minutes_after_start(4), None, 2),
    ]

"""Tests for onboarding, using synthetic files and hand-computed expected results."""

from pathlib import Path

import pytest

from signyard.operators.calls import Reply, Service
from signyard.plans.onboarding import stages
from signyard.plans.onboarding.queries import onboard_vendor_files
from signyard.plans.profiles.rehearsal import make_dry_run_service
from signyard.plans.profiles.store import ProfileStore
from signyard.sources.published import Published
from tests.support import (
    read_csv_rows,
    append_to_tables,
    inspect_during_request,
    minutes_after_start,
    collect_rows,
    values,
)
from tests.vendor_model import make_vendor_file

HEADER = "billboard_id,latitude,longitude,format_type,location,minimal_price"
SPEC = {
    "rename_mapping": {name: name for name in HEADER.split(",")},
    "static_mapping": {"image_urls": "p.jpg", "city": ""},
}
FIELDS = [
    {"field_pos": 1, "field": "billboard_id", "required": True, "waivable": False}
]


def make_upload(file_id, minute, *records, spec=SPEC):
    return make_vendor_file(
        file_id,
        "\n".join([HEADER, *records]),
        spec,
        uploaded_at=minutes_after_start(minute),
    )


def test_onboards_files_end_to_end(spark, tmp_path):
    input_dir = append_to_tables(
        tmp_path / "in",
        vendor_files=[
            make_upload(1, 1, "A,1,2,Blimp,newer,10"),
            make_upload(
                2,
                0,
                "A,1,2,Pole,older,20",
                "B,95,2,Pole,x,30",
                "C,1,2,Pole,y",
                "D,0,0,Pole",
            ),
            make_upload(
                3, 0, "E,1,2,Pole,x,1", spec={"rename_mapping": {"location": "city"}}
            ),
            make_upload(4, 0),
        ],
        target_fields=FIELDS,
        geocoder_replies=[],
        category_entries=[{"entry_id": 1, "name": "Pole", "category_id": "p"}],
        profile_store=[{"billboard_id": "C", "profile": '{"title":"stored"}'}],
        listings=[{"id": "Z9", "source_iid": "C"}],
    )
    sites_df = onboard_vendor_files(spark, input_dir, tmp_path / "out")
    id_a, id_b, id_c = (
        f"{int(minutes_after_start(0).timestamp()) * 1000}-2-{site}" for site in "ABC"
    )
    assert [
        tuple(row.values())
        for row in collect_rows(sites_df.orderBy("file_id", "row_no"))
    ] == [
        (1, 1, "A", False, None, "", 10, None, "success", "newer", id_a, "org-1"),
        (2, 1, "A", True, "p", "", 20, id_a, "success", "newer", id_a, "org-1"),
        (2, 2, "B", True, "p", "", 30, id_b, "error", None, None, None),
        (2, 3, "C", True, "p", "", 25, id_c, "skipped", "stored", "Z9", "org-1"),
    ]

    files_df = Published(spark, tmp_path / "out/files").read()
    summary_cols = (
        "validated_rows",
        "exported_rows",
        "profiled_rows",
        "linked_rows",
        "problem",
    )
    assert values(files_df, "file_id", *summary_cols) == {
        1: (1, 0, 1, 0, "not exported: a format has no category"),
        2: (3, 3, 1, 1, None),
        3: (None, None, None, None, "required fields are not mapped"),
        4: (0, 0, 0, 0, "no valid row"),
    }
    exported_rows = read_csv_rows(
        Path(Published(spark, tmp_path / "out/list").current()).glob("csv/*.csv")
    )
    assert sorted(row["source_iid"] for row in exported_rows) == ["A", "B", "C"]


def test_successful_profiles_are_stored_before_next_request(spark, tmp_path):
    upload = make_upload(1, 0, *(f"S{number},1,2,Pole,x,10" for number in range(30)))
    empty_tables = dict.fromkeys(
        ["geocoder_replies", "category_entries", "profile_store", "listings"], ()
    )
    input_dir = append_to_tables(
        tmp_path / "in", vendor_files=[upload], target_fields=FIELDS, **empty_tables
    )
    stored_count, _ = inspect_during_request(
        tmp_path,
        make_dry_run_service(),
        lambda service: onboard_vendor_files(
            spark, input_dir, tmp_path / "out", service
        ),
        lambda: ProfileStore(spark, tmp_path / "out/store").read().count(),
        batch_num=3,
    )
    assert stored_count == 20


def test_listing_failure_does_not_block_profiling_or_resend_requests(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("No space left")

    upload = make_upload(1, 0, "A,1,2,Pole,first,10", "B,1,2,Pole,second,10")
    empty_tables = dict.fromkeys(
        ["geocoder_replies", "category_entries", "profile_store", "listings"], ()
    )
    input_dir = append_to_tables(
        tmp_path / "in", vendor_files=[upload], target_fields=FIELDS, **empty_tables
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="No space left"):
        patch.setattr(stages, "publish_listings", raise_disk_full)
        onboard_vendor_files(spark, input_dir, tmp_path / "out")
    assert ProfileStore(spark, tmp_path / "out/store").read().count() == 2

    empty_results_service = Service(lambda *_: Reply(200, '{"results": []}'))
    sites_df = onboard_vendor_files(
        spark, input_dir, tmp_path / "out", empty_results_service
    )
    assert values(sites_df, "billboard_id", "status", "profile_title") == {
        "A": ("success", "first"),
        "B": ("success", "second"),
    }

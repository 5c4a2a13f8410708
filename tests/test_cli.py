"""End-to-end CLI tests, from vendor file ingestion to a profile store linked to listings."""

import json
from pathlib import Path

import pytest

from signyard.cli import main
from signyard.jobs import discover_jobs
from signyard.plans.profiles.store import ProfileStore
from signyard.sources import csv_tables, vendor_files
from signyard.sources.published import Published
from signyard.sources.tables import get_table_path
from tests.support import (
    read_csv_rows,
    append_to_tables,
    sample_dir,
    read_sample_rows,
    run_reference_sql,
    values,
)

HEADERS = {
    "Code": "billboard_id",
    "GPS": "coordinates",
    "Medium": "format_type",
    "Price": "minimal_price",
    "Photo": "image_urls",
}
SELLER_ARGS = ("--organization-id", "acme", "--owner-id", "sam")


def run(*args):
    return main([str(arg) for arg in args])


def read_published_csv(spark, out_dir):
    return read_csv_rows(Path(Published(spark, out_dir).current()).glob("csv/**/*.csv"))


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        f'S{n % 2500},"77.6, 12.{n}",Skywalk,{n if n % 7 else "N/A"},p.jpg'
        for n in range(3000)
    ]
    (landing_dir / "june sites.csv").write_text(
        "\n".join([" , ".join(HEADERS), *lines, ",,"])
    )
    spec = {"source_file": "june sites.csv", "rename_mapping": HEADERS}
    (landing_dir / "spec.json").write_text(json.dumps(spec))
    return landing_dir


def test_pipeline_runs_end_to_end(spark, tmp_path, landing):
    (landing / "stray.csv").write_text("a\n1")
    required_fields = [
        {"field_pos": 1, "field": "billboard_id", "required": True, "waivable": False}
    ]
    fields_path = get_table_path(
        append_to_tables(tmp_path / "tables", target_fields=required_fields),
        "target_fields",
    )
    assert (
        run("accept", landing, "--fields", fields_path, "--out", tmp_path / "uploads")
        == 1
    )
    assert run("clean", tmp_path / "uploads", "--out", tmp_path / "clean") == 0
    sites = read_published_csv(spark, tmp_path / "clean")
    assert len(sites) == 2500

    clean_dir = tmp_path / "clean"
    for overrides_json, exit_code in [('{"Hoarding": "h"}', 1), ('{"Gantry": "c"}', 0)]:
        (tmp_path / "fixes.json").write_text(overrides_json)
        assert (
            run("categories", tmp_path / "fixes.json", "--out", tmp_path / "map") == 0
        )
        list_args = ("list", clean_dir, *SELLER_ARGS, "--categories", tmp_path / "map")
        assert run(*list_args, "--out", tmp_path / "list") == exit_code
        assert (read_published_csv(spark, tmp_path / "list") == []) == exit_code
    saved_categories = values(Published(spark, tmp_path / "map").read(), "name", "seq")
    assert saved_categories == {"Hoarding": 1, "Gantry": 2}
    assert [
        row["category_id"] for row in read_published_csv(spark, tmp_path / "list")
    ] == ["c"] * 2500

    dry_run_args = ("--rehearse", "--spread", "--store", tmp_path / "real")
    assert run("profile", clean_dir, *dry_run_args, "--out", tmp_path / "profile") == 0
    assert not (tmp_path / "real").exists()

    store_dir = tmp_path / "profile" / "rehearsal"
    listing_rows = [{"id": "L1", "source_iid": "S3", "organization_id": "acme"}]
    listings_path = get_table_path(
        append_to_tables(tmp_path / "tables", listings=listing_rows), "listings"
    )
    assert (
        run("sync", listings_path, "--store", store_dir, "--out", tmp_path / "sync")
        == 0
    )
    links = values(ProfileStore(spark, store_dir).read(), "billboard_id", "market_id")
    assert links == {f"S{n}": "L1" if n == 3 else None for n in range(2500)}


def test_sync_accepts_upserted_store_and_rejects_missing_store(spark, tmp_path):
    input_dir = sample_dir("sf0.001")
    sync_args = (
        "sync",
        get_table_path(input_dir, "listings"),
        "--store",
        tmp_path / "store",
    )
    with pytest.raises(FileNotFoundError, match="no profile store"):
        run(*sync_args, "--out", tmp_path / "sync")
    assert run("run", "upsert_profiles", input_dir, "--out", tmp_path) == 0
    assert run(*sync_args, "--out", tmp_path / "sync") == 0
    stored_ids = {
        row["billboard_id"] for row in run_reference_sql("upsert_profiles", input_dir)
    } - {""}
    matched_count = sum(
        row["source_iid"] in stored_ids
        for row in read_sample_rows(input_dir, "listings")
    )
    assert (
        Published(spark, tmp_path / "sync").read("summary").first().matched
        == matched_count
        > 0
    )


def test_every_landing_file_is_cleaned_or_reported(spark, tmp_path):
    landing_dir = tmp_path / "vendor_id=7"
    landing_dir.mkdir()
    (landing_dir / "empty.csv").touch()
    (landing_dir / "_june.csv").write_text('Code,GPS,Photo\nA,"2,1",p')
    (landing_dir / "_june.json").write_text(
        json.dumps({"source_file": "_june.csv", "rename_mapping": HEADERS})
    )
    assert run("clean", landing_dir, "--out", tmp_path / "clean") == 1
    metrics_df = Published(spark, tmp_path / "clean").read("metrics")
    assert values(
        metrics_df, "original_filename", "vendor_id", "validated_rows", "problem"
    ) == {
        "empty.csv": (7, 0, "unreadable: no header row"),
        "_june.csv": (7, 1, None),
    }


def test_multipart_output_is_read_as_one_sheet(spark, tmp_path, landing, monkeypatch):
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 4)
    lines = [f'S{n},"2,1",{"Pole" if n else "Blimp"},5,p' for n in range(10)]
    (landing / "june sites.csv").write_text("\n".join([",".join(HEADERS), *lines]))
    assert run("clean", landing, "--out", tmp_path / "clean") == 0
    assert len(list((tmp_path / "clean").rglob("*.csv"))) == 3

    (tmp_path / "map.json").write_text('{"Pole": "p"}')
    list_args = (
        "list",
        tmp_path / "clean",
        *SELLER_ARGS,
        "--categories",
        tmp_path / "map.json",
    )
    assert run(*list_args, "--out", tmp_path / "list") == 1
    listings = (
        Published(spark, tmp_path / "list").read("listings").orderBy("row_id").collect()
    )
    assert [row.source_iid for row in listings] == [f"S{n}" for n in range(10)]
    assert {(row.sheet_id, row.exported) for row in listings} == {
        (listings[0].sheet_id, False)
    }


def test_draft_spec_is_usable_without_edits(spark, tmp_path, landing):
    (landing / "new.csv").write_text('Code,Coords,Photo\nN1,"77.6, 12.9",p.jpg')
    fields_path = get_table_path(sample_dir("sf0.001"), "target_fields")
    assert (
        run("draft", landing, "--fields", fields_path, "--out", tmp_path / "drafts")
        == 1
    )
    draft_paths = Path(Published(spark, tmp_path / "drafts").current()).glob("*.json")
    [draft] = filter(None, (path.read_text() for path in draft_paths))
    assert "city" in json.loads(draft)["missing"]

    (landing / "new.json").write_text(draft)
    assert run("clean", landing, "--only", "new.csv", "--out", tmp_path / "clean") == 0
    [site] = read_published_csv(spark, tmp_path / "clean")
    assert (site["billboard_id"], site["lat"], site["image_urls"]) == (
        "N1",
        "12.9",
        "p.jpg",
    )


def test_input_splits_do_not_change_cleaned_output(
    spark, monkeypatch, tmp_path, landing
):
    clean_args = ("clean", landing, "--only", "june sites.csv", "--out")
    assert run(*clean_args, tmp_path / "whole") == 0
    monkeypatch.setattr(vendor_files, "RANGE_BYTES", 10_000)
    assert run(*clean_args, tmp_path / "split") == 0
    unsplit_rows, split_rows = (
        read_published_csv(spark, tmp_path / name) for name in ("whole", "split")
    )
    assert sorted(split_rows, key=str) == sorted(unsplit_rows, key=str)


def test_lists_jobs_and_runs_job_by_name(spark, tmp_path, capsys):
    assert run("jobs") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert run("run", "link_coverage", sample_dir("sf0.001"), "--out", tmp_path) == 0
    assert Published(spark, tmp_path / "result").read().count() == 1

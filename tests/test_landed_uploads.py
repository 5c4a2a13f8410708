"""Landing folder ingestion handles files of any size and ingests each file version exactly once.

All test files are synthetic, and some are intentionally malformed.
"""

import json
import os
import random
from io import SEEK_END

import pytest
from pyspark.errors import PythonException

from signyard.plans.intake.fields import Field
from signyard.plans.intake.uploads import (
    ingest_landing_folder,
    open_stored_files,
    read_stored_files,
    get_upload_audit,
)
from signyard.sources import pieces, vendor_files
from signyard.sources.landing import list_landed_files, open_landing, read_landing
from signyard.sources.pieces import copy_in_pieces, open_file
from signyard.sources.vendor_files import filled_cells, open_files_without_shuffle
from signyard.sources.workspace import materialize
from tests.support import assert_same_rows, collect_rows, values
from tests.vendor_model import build_sheet_xml, workbook

FIELDS = [Field(1, "billboard_id", [], required=True, stand_in=None, waivable=False)]


def write_landing_file(folder, name, content, second=1, id_header="Code"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)
    os.utime(folder / name, (second, second))
    spec = {"source_file": name, "rename_mapping": {id_header: "billboard_id"}}
    (folder / f"{name}.json").write_text(json.dumps(spec))


def test_chunked_copy_matches_source_and_never_mixes_versions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 10)
    rng = random.Random(0)
    landing_dir = tmp_path / "landing"
    uri = tmp_path.as_uri()
    contents = {f"{size}.csv": rng.randbytes(size) for size in (0, 1, 10, 11, 30, 257)}
    landing_dir.mkdir()
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)
    files_df = materialize(list_landed_files(spark, landing_dir.as_uri()))
    copy_paths = values(
        copy_in_pieces(files_df, uri, uri, "a-1"), "original_filename", "pieces"
    )

    (landing_dir / "30.csv").write_bytes(bytes(30))
    with pytest.raises(PythonException, match="30.csv has changed"):
        copy_in_pieces(files_df, uri, uri, "b")
    # A retried task does not overwrite completed chunks.
    copy_in_pieces(files_df, uri, uri, "a-1")
    for name, content in contents.items():
        with open_file(uri, f"{tmp_path}/{copy_paths[name]}") as stream:
            assert stream.read() == content and stream.seek(0, SEEK_END) == len(content)
        for offset, length in (
            (rng.randrange(270), rng.randrange(35)) for _ in range(50)
        ):
            with open_file(uri, f"{tmp_path}/{copy_paths[name]}") as stream:
                stream.seek(offset)
                assert stream.read(length) == content[offset : offset + length]


def test_large_files_round_trip_through_chunked_storage(spark, monkeypatch, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out 100%"
    csv_text = "\r\n".join(
        ["Code,Note", *(f'S{number},"Île\nline, two"' for number in range(400))]
    )
    workbook_bytes = workbook(
        build_sheet_xml([["Code"], *([f"W{number}"] for number in range(200))])
    )
    write_landing_file(landing_dir, "large.csv", csv_text.encode())
    write_landing_file(landing_dir, "large.xlsx", workbook_bytes)
    write_landing_file(landing_dir, "small.csv", b"Code\n1")
    write_landing_file(landing_dir, "open.csv", csv_text.encode() + b'\n"')
    expected = collect_rows(
        filled_cells(open_files_without_shuffle(read_landing(spark, landing_dir)))
    )

    monkeypatch.setattr(vendor_files, "RANGE_BYTES", 1000)
    monkeypatch.setattr(pieces, "PIECE_BYTES", 700)
    result = ingest_landing_folder(spark, landing_dir, FIELDS, out_dir)
    rejection_reasons = values(result.refused, "original_filename", "problem")
    assert rejection_reasons == {"open.csv": "unreadable: ends inside quotes"}
    inline_contents = values(result.stored, "original_filename", "content")
    assert inline_contents == {
        "large.csv": None,
        "large.xlsx": None,
        "small.csv": b"Code\n1",
    }
    chunk_sizes = [path.stat().st_size for path in out_dir.glob("pieces/*/*/*")]
    assert max(chunk_sizes) == 700 and sum(chunk_sizes) == len(csv_text.encode()) + len(
        workbook_bytes
    )

    for name in inline_contents:
        (landing_dir / name).write_bytes(b"")
    assert_same_rows(
        filled_cells(open_stored_files(read_stored_files(spark, out_dir), out_dir)),
        expected,
    )


def test_rerun_ingests_only_new_or_changed_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    assert read_stored_files(spark, out_dir) is None
    for name in ("same", "resent", "grown", "remapped"):
        write_landing_file(landing_dir, f"{name}.csv", b"Code,Id\n1,2")
    for name in ("mended", "unmapped"):
        write_landing_file(landing_dir, f"{name}.csv", b"Id\n1")
    assert ingest_landing_folder(spark, landing_dir, FIELDS, out_dir).audit.count() == 4

    write_landing_file(landing_dir, "resent.csv", b"Code,Id\n3,4", second=2)
    write_landing_file(landing_dir, "grown.csv", b"Code,Id\n1,20")
    write_landing_file(landing_dir, "remapped.csv", b"Code,Id\n1,2", id_header="Id")
    write_landing_file(landing_dir, "mended.csv", b"Id\n1", id_header="Id")
    for vendor_id in range(1, 9):
        write_landing_file(
            landing_dir / f"vendor_id={vendor_id}", "same.csv", b"Code\n5"
        )
    rerun_result = ingest_landing_folder(spark, landing_dir, FIELDS, out_dir)
    ingested = values(
        rerun_result.stored.filter("vendor_id = 0"), "original_filename", "content"
    )
    assert ingested.keys() == {"resent.csv", "grown.csv", "remapped.csv", "mended.csv"}
    assert [row["original_filename"] for row in collect_rows(rerun_result.refused)] == [
        "unmapped.csv"
    ]
    assert get_upload_audit(spark, out_dir).read().count() == 4 + 4 + 8

    stored = values(
        read_stored_files(spark, out_dir), "stored_filename", "vendor_id", "content"
    )
    assert len(stored) == 5 + 8
    assert stored["1000_same.csv"] == (0, b"Code,Id\n1,2")
    assert stored["1000_grown.csv"] == (0, b"Code,Id\n1,20")
    assert stored["2000_resent.csv"] == (0, b"Code,Id\n3,4")


def test_landed_files_are_not_shuffled_between_read_and_decode(spark, tmp_path, capsys):
    write_landing_file(tmp_path, "a.csv", b"Code\n1")
    open_landing(spark, tmp_path).explain()
    _, plan_after_read, plan_before_read = capsys.readouterr().out.split(
        "MapInArrow", 2
    )
    assert "Exchange" in plan_before_read and "Exchange" not in plan_after_read

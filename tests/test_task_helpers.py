"""Tests for helpers that run inside Spark tasks, using synthetic files and replies."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from signyard.operators.calls import Reply
from signyard.plans.profiles.replies import answers_in
from signyard.sources import csv_tables, decoding
from tests.support import make_df
from tests.vendor_model import workbook


@pytest.mark.parametrize("whole_xml_bytes", [0, 1 << 20])
def test_in_memory_and_streaming_workbook_parsing_match(monkeypatch, whole_xml_bytes):
    monkeypatch.setattr(decoding, "WHOLE_XML_BYTES", whole_xml_bytes)
    shared_strings_xml = (
        "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch</t></r></si>"
    )
    rows_xml = (
        '<row><c r="C1" t="s"><v>1</v></c><c r="a1" t="s"><v>0</v></c><extLst/></row>'
        '<row r="4"><c r="AA4"><v>7</v></c><c><is><t>next</t></is></c></row>'
    )
    _, decoded_rows = decoding.decode(
        "sites.xlsx", workbook(rows_xml, shared_strings_xml)
    )
    assert list(decoded_rows) == [
        (0, ["plain", "", "rich"]),
        (3, [""] * 26 + ["7", "next"]),
    ]
    with pytest.raises(
        decoding.UnreadableFileError, match=decoding.CORRUPT_WORKBOOK_ERROR
    ):
        list(
            decoding.decode(
                "sites.xlsx", workbook(f"{rows_xml}<row>", shared_strings_xml)
            )[1]
        )


def test_csv_parts_keep_header_and_quoting_across_batches(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    file_schema = "file_id long, original_filename string, header array<string>"
    file = {"file_id": 1, "original_filename": "a.csv", "header": ["x,y", "z"]}
    data = [['5"', None], ["a\nb", " é\r"], [None], ["", "c,d"]]
    rows = [
        file | {"row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(data, start=1)
    ]
    files_df = make_df(spark, file_schema, [file, file | {"file_id": 2}])
    records_df = make_df(
        spark, f"{file_schema}, row_no long, cells array<string>", rows
    )
    manifest = csv_tables.write_csv_per_file(
        files_df, records_df, str(tmp_path), "out"
    ).collect()
    part_paths = (path for row in manifest for path in row.parts)
    assert {path: (tmp_path / path).read_bytes().decode() for path in part_paths} == {
        "out_a/1/part-00000.csv": '"x,y",z\n"5""",\n"a\nb"," é\r"\n',
        "out_a/1/part-00001.csv": '"x,y",z\n""\n,"c,d"\n',
        "out_a/2/part-00000.csv": '"x,y",z\n',
    }


def test_reply_parsing_preserves_raw_json_for_non_string_values():
    body = """{"results": [
        {"billboard_id": 1.50, "status": "succ\\u0065ss", "error": false, "profile": {"a": 1.0}},
        {"billboard_id": "A", "billboard_id": null, "error": "", "profile": 0},
        {"profile": null}, 7
    ]}"""
    assert answers_in(Reply(200, body)) == [
        ("1.50", True, "false", '{"a": 1.0}'),
        (None, False, "", "0"),
        *[(None, False, None, None)] * 2,
    ]


def test_helpers_unpickle_on_executor_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['signyard'] = None; pickle.load(sys.stdin.buffer)"
    pickled_helpers = cloudpickle.dumps([answers_in, decoding.decode])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_helpers, cwd=tmp_path, check=True
    )

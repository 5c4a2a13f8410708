"""Test vendor file parsing, validation and mapping against a pure-Python reference model."""

import json
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from signyard.plans.intake import queries
from signyard.plans.intake.uploads import get_upload_audit
from signyard.sources.published import Published
from signyard.sources.tables import RAW_COLUMNS, SITE_COLUMNS
from signyard.sources.vendor_files import MAX_BUFFERED_ROWS
from tests import vendor_model as model
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    append_to_tables,
    collect_rows,
    sample_dir,
    read_sample_rows,
    values,
)
from tests.vendor_model import make_vendor_file, workbook


@pytest.fixture(scope="module")
def files(data_dir):
    return read_sample_rows(data_dir, "vendor_files")


@pytest.fixture(scope="module")
def sheets(files):
    return {file["file_id"]: sheet for file in files if (sheet := model.read(file))}


@pytest.fixture(scope="module")
def fields(data_dir):
    return sorted(
        read_sample_rows(data_dir, "target_fields"),
        key=lambda field: field["field_pos"],
    )


def read_reported_problems(spark, out_dir):
    return set(values(Published(spark, out_dir).read(), "file_id", "problem"))


def test_scans_return_all_non_empty_cells(spark, data_dir, files, sheets, tmp_path):
    cells = {"xlsx": [], "csv": []}
    for file_id, sheet in sheets.items():
        for row_no, record in sheet.records.items():
            for col_no, value in record.items():
                cell = {"file_id": file_id, "row_no": row_no, "col_no": col_no}
                cell |= {"header": sheet.headers[col_no - 1], "value": value}
                if sheet.read_as == "xlsx":
                    cells["xlsx"].append(cell)
                else:
                    cells["csv"].append({**cell, "encoding": sheet.read_as})
    assert_same_rows(
        queries.scan_csv_files(spark, data_dir, tmp_path / "a"), cells["csv"]
    )
    assert_same_rows(
        queries.scan_workbooks(spark, data_dir, tmp_path / "b"), cells["xlsx"]
    )
    unreadable_ids = {file["file_id"] for file in files} - set(sheets)
    assert (
        read_reported_problems(spark, tmp_path / "a")
        | read_reported_problems(spark, tmp_path / "b")
        == unreadable_ids
    )


def test_audit_describes_every_file(spark, data_dir, files, sheets):
    expected = {file["file_id"]: (False, None, None, None, None) for file in files}
    for file_id, sheet in sheets.items():
        non_empty_count = sum(map(len, sheet.records.values()))
        expected[file_id] = (
            True,
            sheet.read_as,
            sheet.headers,
            len(sheet.records),
            non_empty_count,
        )
    audit_df = queries.audit_vendor_files(spark, data_dir)
    assert values(audit_df, *audit_df.columns) == expected


def test_workbook_scan_preserves_cell_positions_and_raw_text(spark, tmp_path):
    rows_xml = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c></row>'
        '<row r="4"><c r="A4"><v>1.50</v></c><c r="B4" t="s"><v>1</v></c><c r="C4"/>'
        '<c r="AA4" t="str"><f>X()</f><v>far</v></c></row>'
        '<row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c></row>'
    )
    shared_strings = "<si><t> NA </t></si><si><r><t>Ma </t></r><r><t>in</t></r><rPh><t>hint</t></rPh></si>"
    workbooks = [
        workbook(rows_xml, shared_strings),
        workbook('<row r="2"><c r="A2"><v>1</v></c></row>'),
    ]
    files = [
        make_vendor_file(n, content, original_filename="b.xls")
        for n, content in enumerate(workbooks)
    ]
    cells_df = queries.scan_workbooks(
        spark, append_to_tables(tmp_path, vendor_files=files)
    )
    assert sorted(map(tuple, cells_df.collect())) == [
        (0, 3, 1, "", "1.50"),
        (0, 3, 2, "NA", "Ma in"),
        (0, 3, 27, "", "far"),
        (0, 4, 1, "", "1"),
    ]


def test_large_files_and_cells_are_not_truncated(spark, tmp_path):
    ids = [str(n) for n in range(MAX_BUFFERED_ROWS)] + ["x" * 300_000]
    spec = '{"rename_mapping": {"Code": "city", "Code": "billboard_id"}}'
    text = "\n".join(["Code", *ids])
    file_with_bad_last_row = make_vendor_file(2, f"{text}\none,too many", spec)
    input_dir = append_to_tables(
        tmp_path, vendor_files=[make_vendor_file(1, text, spec), file_with_bad_last_row]
    )
    mapped_df = queries.map_vendor_columns(spark, input_dir)
    assert values(mapped_df, "row_no", "billboard_id") == dict(enumerate(ids, start=1))


def reference_suggestions(headers, fields, mode):
    """Return the expected suggestions as a mapping of field name to (column number, alias)."""
    substitute_fields = {field["stand_in"] for field in fields}
    normalized_headers = [
        header.lower().replace(" ", "_").replace(".", "") for header in headers
    ]

    def get_priority(field):
        replaced_positions = [
            other["field_pos"]
            for other in fields
            if other["stand_in"] == field["field"]
        ]
        return min(replaced_positions, default=field["field_pos"])

    match_by_column = {}
    for field in sorted(fields, key=get_priority):
        if (
            field["field"] in substitute_fields
            if mode == "split"
            else field["stand_in"]
        ):
            continue
        candidates = [
            (n, None) for n, header in enumerate(headers) if header == field["field"]
        ]
        candidates += [
            (n, a)
            for a in field["aliases"]
            for n, header in enumerate(normalized_headers)
            if a in header
        ]
        if candidates:
            match_by_column[candidates[0][0] + 1] = (field["field"], candidates[0][1])
    return {name: (col_no, alias) for col_no, (name, alias) in match_by_column.items()}


def test_suggestions_prefer_exact_names_over_aliases(spark, data_dir, sheets, fields):
    expected = [
        (file_id, mode, name, col_no, sheet.headers[col_no - 1], alias)
        for file_id, sheet in sheets.items()
        for mode in ("split", "combined")
        for name, (col_no, alias) in reference_suggestions(
            sheet.headers, fields, mode
        ).items()
    ]
    actual = queries.suggest_column_mapping(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_suggestions_are_scored_against_confirmed_specs(
    spark, data_dir, files, sheets, fields
):
    substitute_fields = {field["stand_in"] for field in fields}
    confirmed = Counter()
    suggested = Counter()
    correct = Counter()
    for file in files:
        if not (renames := model.get_applicable_renames(file)):
            continue
        confirmed.update(renames.values())
        headers = sheets[file["file_id"]].headers
        for mode in ("split", "combined"):
            for name, (col_no, _) in reference_suggestions(
                headers, fields, mode
            ).items():
                if (name in substitute_fields) == (mode == "combined"):
                    suggested[name] += 1
                    correct[name] += renames.get(headers[col_no - 1]) == name
    expected = {}
    for name in (field["field"] for field in fields):
        precision_recall = (
            correct[name] / totals[name] if totals[name] else None
            for totals in (suggested, confirmed)
        )
        expected[name] = (
            confirmed[name],
            suggested[name],
            correct[name],
            *precision_recall,
        )
    scores_df = queries.score_mapping_suggestions(spark, data_dir)
    assert values(scores_df, *scores_df.columns) == expected


def reference_field_check(file, fields):
    mapped = model.mapped_fields(file)
    unmapped_required = [
        f for f in fields if f["required"] and not {f["field"], f["stand_in"]} & mapped
    ]
    missing = [field["field"] for field in unmapped_required if not field["waivable"]]
    waived = [field["field"] for field in unmapped_required if field["waivable"]]
    return len(mapped), missing, waived, bool(mapped) and not missing


def test_required_fields_are_checked(spark, data_dir, files, fields):
    validation_df = queries.check_required_fields(spark, data_dir)
    expected = {file["file_id"]: reference_field_check(file, fields) for file in files}
    assert values(validation_df, *validation_df.columns) == expected


def test_draft_selects_coordinate_and_dimension_modes_independently(spark, tmp_path):
    split_coords = {"Lat": "latitude", "Lon": "longitude"}
    combined_coords = {"GPS": "coordinates"}
    split_size = {"Width": "width_ft", "Height": "height_ft"}
    combined_size = {"Size": "dimensions"}
    layouts = [
        a | b
        for a in (split_coords, combined_coords)
        for b in (split_size, combined_size)
    ]
    files = [
        make_vendor_file(file_id, ",".join(layout))
        for file_id, layout in enumerate(layouts)
    ]
    fields = read_sample_rows(sample_dir("sf0.001"), "target_fields")
    input_dir = append_to_tables(tmp_path, vendor_files=files, target_fields=fields)
    drafts = collect_rows(
        queries.draft_mapping_specs(spark, input_dir).orderBy("file_id")
    )
    assert [
        json.loads(draft["mapping_spec"])["rename_mapping"] for draft in drafts
    ] == layouts
    combined_fields = ["coordinates", "dimensions"]
    assert [draft["combined"] for draft in drafts] == [
        [],
        combined_fields[1:],
        combined_fields[:1],
        combined_fields,
    ]


def test_draft_has_no_more_missing_fields_than_either_mode(
    spark, data_dir, files, sheets, fields
):
    drafts = {
        row["file_id"]: row
        for row in collect_rows(queries.draft_mapping_specs(spark, data_dir))
    }
    assert drafts.keys() == sheets.keys()
    for file in (file for file in files if file["file_id"] in drafts):
        headers, draft = sheets[file["file_id"]].headers, drafts[file["file_id"]]
        assert draft["missing"] == reference_field_check(file | draft, fields)[1]
        for mode in ("split", "combined"):
            suggestions = reference_suggestions(headers, fields, mode)
            renames = {
                headers[col_no - 1]: name for name, (col_no, _) in suggestions.items()
            }
            spec = {"mapping_spec": json.dumps({"rename_mapping": renames})}
            assert len(draft["missing"]) <= len(
                reference_field_check(file | spec, fields)[1]
            )


def test_uploads_with_same_name_and_timestamp_get_unique_filenames(spark, tmp_path):
    metadata = {
        "original_filename": "a.csv",
        "uploaded_at": datetime.fromtimestamp(5, UTC),
    }
    files = [
        make_vendor_file(n, "x", {"static_mapping": {"city": "P"}}, **metadata)
        for n in (2, 3)
    ]
    rejected_file = make_vendor_file(1, "x", **metadata)
    input_dir = append_to_tables(
        tmp_path, vendor_files=[rejected_file, *files], target_fields=[]
    )
    stored_names = values(
        queries.accept_uploads(spark, input_dir), "file_id", "stored_filename"
    )
    assert stored_names == {2: "5000_a.csv", 3: "5000-3_a.csv"}


def test_accept_uploads_stores_copies_and_appends_to_audit_log(
    spark, data_dir, files, fields, tmp_path
):
    valid_files = {
        file["file_id"]: file
        for file in files
        if reference_field_check(file, fields)[3]
    }
    audit_rows = collect_rows(queries.accept_uploads(spark, data_dir, tmp_path))
    assert valid_files and sorted(row["file_id"] for row in audit_rows) == sorted(
        valid_files
    )

    copies_df = spark.read.parquet(audit_rows[0]["public_url"].partition("#")[0])
    stored_files = values(
        copies_df, "file_id", "stored_filename", "content", "mapping_spec"
    )
    used_names = set()
    for row in sorted(audit_rows, key=lambda row: row["file_id"]):
        file = valid_files[row["file_id"]]
        uploaded_at = file["uploaded_at"]
        millis = int(uploaded_at.timestamp()) * 1000 + uploaded_at.microsecond // 1000
        name = f"{millis}_{file['original_filename']}"
        name = (
            name.replace("_", f"-{row['file_id']}_", 1) if name in used_names else name
        )
        used_names.add(name)
        assert (row["upload_timestamp"], row["storage_path"]) == (millis, name)
        assert (
            row["file_format"] == file["original_filename"].rpartition(".")[2].lower()
        )
        assert stored_files[row["file_id"]] == (
            name,
            file["content"],
            file["mapping_spec"],
        )
    assert spark.read.parquet(f"{tmp_path}/refused/*").count() == len(files) - len(
        valid_files
    )

    queries.accept_uploads(spark, data_dir, tmp_path)
    assert get_upload_audit(spark, tmp_path).read().count() == 2 * len(valid_files)


def test_columns_are_mapped_using_per_file_spec(spark, data_dir, files, tmp_path):
    records_by_file = {
        file["file_id"]: model.get_mapped_records(file) for file in files
    }
    expected = [
        {
            "file_id": file_id,
            "row_no": row_no,
            **{name: record.get(name) for name in RAW_COLUMNS},
        }
        for file_id, records in records_by_file.items()
        for row_no, record in (records or {}).items()
    ]
    assert_same_rows(queries.map_vendor_columns(spark, data_dir, tmp_path), expected)
    assert read_reported_problems(spark, tmp_path) == {
        key for key, records in records_by_file.items() if records is None
    }


def test_mapped_data_export_uses_strict_numeric_parsing(
    spark, data_dir, files, tmp_path
):
    exported_df = queries.export_mapped_data(spark, data_dir, tmp_path)
    version_dir = Path(Published(spark, tmp_path).current())
    expected = []
    for file in files:
        if not (records := model.get_mapped_records(file)):
            continue
        mapped = model.mapped_fields(file)
        for row_no, record in records.items():
            row = {
                name: record[name] if name in mapped else None
                for name in exported_df.columns[2:]
            }
            row |= {name: model.number(row[name]) for name in exported_df.columns[4:]}
            expected.append({"file_id": file["file_id"], "row_no": row_no, **row})

        csv_rows = read_csv_rows(
            version_dir.glob(f"csv/mapped_*/**/{file['file_id']}/*.csv")
        )
        assert {name for row in csv_rows for name in row} == mapped
        for name in mapped - set(exported_df.columns[4:]):
            assert [row[name] for row in csv_rows] == [
                row[name] or "" for row in records.values()
            ]
    assert_same_rows(exported_df, expected)


def test_headers_are_compared_with_profile_columns(spark, data_dir, sheets):
    expected = []
    for file_id, sheet in sheets.items():
        required = set(SITE_COLUMNS)
        headers = set(sheet.headers)
        states = {
            "present": required & headers,
            "missing": required - headers,
            "extra": headers - required,
        }
        is_blocked = bool(states["missing"])
        expected += [
            (file_id, name, state, is_blocked)
            for state in states
            for name in states[state]
        ]
    actual = queries.diff_profile_columns(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_tracks_schema_drift_between_consecutive_uploads(
    spark, data_dir, files, sheets
):
    expected, latest_by_key = {}, {}
    for file in sorted(files, key=lambda file: (file["uploaded_at"], file["file_id"])):
        if file["file_id"] not in sheets:
            continue
        file_key = file["vendor_id"], file["original_filename"]
        if previous_file := latest_by_key.get(file_key):
            old, new = (
                dict.fromkeys(sheets[upload["file_id"]].headers)
                for upload in (previous_file, file)
            )
            renames = model.get_applicable_renames(previous_file)
            lost_fields = sorted(
                {field for header, field in renames.items() if header not in new}
            )
            added = [h for h in new if h not in old]
            removed = [h for h in old if h not in new]
            is_reusable = bool(renames) and not lost_fields
            expected[file["file_id"]] = (
                *file_key,
                previous_file["file_id"],
                added,
                removed,
                lost_fields,
                is_reusable,
            )
        latest_by_key[file_key] = file
    changes_df = queries.track_layout_changes(spark, data_dir)
    assert expected and values(changes_df, *changes_df.columns) == expected


def test_listing_sheets_use_first_available_source_column(
    spark, data_dir, files, sheets, tmp_path
):
    coordinates_pattern = r"(-?[0-9]+(?:\.[0-9]+)?)[,\s]+(-?[0-9]+(?:\.[0-9]+)?)"
    dimensions_pattern = r"([0-9]+(?:\.[0-9]+)?)\s*[xX*]\s*([0-9]+(?:\.[0-9]+)?)"

    def parse_first_available(record, source_columns, default):
        return next(
            (model.number(record[name]) for name in source_columns if name in record),
            default,
        )

    def parse_pair(pattern, text):
        match = re.search(pattern, text or "")
        return map(float, match.groups()) if match else (None, None)

    expected = []
    rejected_ids = {file["file_id"] for file in files}
    for file_id, sheet in sheets.items():
        columns = sheet.columns([header.lower() for header in sheet.headers])
        lat_names, lon_names = ["latitude", "lat"], ["longitude", "lng", "lon"]
        if not all(
            columns.keys() & {*names, "coordinates"} for names in (lat_names, lon_names)
        ):
            continue
        rejected_ids.remove(file_id)
        for row_no, cells in sheet.records.items():
            record = {name: cells.get(column) for name, column in columns.items()}
            lat, lon = parse_pair(coordinates_pattern, record.get("coordinates"))
            width, height = parse_pair(dimensions_pattern, record.get("dimensions"))
            row = {
                "file_id": file_id,
                "row_no": row_no,
                "lat": parse_first_available(record, lat_names, lat),
                "lon": parse_first_available(record, lon_names, lon),
                "width_ft": parse_first_available(record, ["width_ft"], width),
                "height_ft": parse_first_available(record, ["height_ft"], height),
            }
            for rate_column in ("base_rate_per_unit", "card_rate_per_unit"):
                row[rate_column] = parse_first_available(
                    record, [rate_column, rate_column.replace("unit", "month")], 0.0
                )
            expected.append(row)
    assert_same_rows(queries.read_listing_sheets(spark, data_dir, tmp_path), expected)
    assert read_reported_problems(spark, tmp_path) == rejected_ids


def test_inventory_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        " a ",
        "007",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
    ]
    texts += [
        "#",
        "nan",
        "null",
        "\t",
        "\xa0é₹📨",
        "\ufeffa",
        "a\x00b",
        "\x00",
        "x" * 50_000,
    ]
    numbers = [0.1 + 0.2, -0.0, 1e-300, 1.7976931348623157e308, None]
    rows = [
        {"row_id": n, "sheet_id": 1, "lat": numbers[n % 5], "quantity": 2**63 - 1}
        | dict.fromkeys(["billboard_id", "location", "image_urls"], text)
        for n, text in enumerate(texts)
    ]
    input_dir = append_to_tables(tmp_path / "in", site_inventory=rows)
    queries.export_inventory_csv(spark, input_dir, tmp_path / "out")
    rerun_df = queries.export_inventory_csv(spark, input_dir, tmp_path / "out")
    assert collect_rows(rerun_df.select(*rows[0]).orderBy("row_id")) == rows

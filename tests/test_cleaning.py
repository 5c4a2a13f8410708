"""Test cleaning rules on hand-computed cases, and parity between the file and row jobs."""

from dataclasses import replace
from pathlib import Path

import pytest

from signyard.plans.cleaning import inventory, queries
from signyard.plans.cleaning.rules import DEFAULT_RULES
from signyard.sources.published import Published
from tests import vendor_model as model
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    append_to_tables,
    make_df,
    read_sample_rows,
    run_reference_sql,
    values,
)
from tests.vendor_model import build_sheet_xml, make_vendor_file, workbook

VALID_ROW = {"upload_id": 1, "latitude": "12", "longitude": "77", "image_urls": "x"}


def sites(*rows):
    return [
        {"row_id": n, "billboard_id": f"S{n}", **VALID_ROW, **row}
        for n, row in enumerate(rows)
    ]


def test_cleaning_deduplicates_then_imputes_then_validates(spark, tmp_path):
    rows = sites(
        {
            "billboard_id": " A",
            "image_urls": " None ",
            "width_ft": "10",
            "minimal_price": "100",
        },
        {"billboard_id": "A ", "width_ft": "900", "minimal_price": "9,000"},
        {
            "billboard_id": "a",
            "width_ft": "30",
            "minimal_price": "Rs. 400",
            "latitude": "0",
        },
        {"billboard_id": None},
        {"latitude": "0", "longitude": "0"},
        {"latitude": "abc", "coordinates": "77.6, 12.9"},
        {"latitude": None, "coordinates": "77.6, 12.9, 900", "dimensions": "20x10"},
        {
            "format_type": "Bus Shelter",
            "dimensions": "W20 H10",
            "card_rate_per_month": "-5",
        },
        {"upload_id": 2, "minimal_price": "0"},
        {"upload_id": 2},
    )
    input_dir = append_to_tables(
        tmp_path / "in", site_rows=rows[::-1], geocoder_replies=[]
    )
    cleaned_df = queries.clean_inventory(spark, input_dir, tmp_path / "out")
    columns = (
        "lat",
        "width_ft",
        "height_ft",
        "base_rate_per_unit",
        "card_rate_per_unit",
    )
    assert values(cleaned_df, "row_id", *columns) == {
        2: (0, 30, 10, 400, 400 * 1.1),
        6: (12.9, 20, 10, 250, 250 * 1.1),
        7: (12, 25, 20, 250, 5),
        8: (12, 20, 10, 0, 0),
        9: (12, 20, 10, 15000, 15000 * 1.1),
    }
    metrics_df = Published(spark, tmp_path / "out").read("metrics")
    assert values(metrics_df, *metrics_df.columns) == {
        1: (8, 6, 5, 0, 5, 1, 2, 3, "SUCCESS_WITH_DROPS"),
        2: (2, 2, 2, 0, 2, 0, 0, 2, "SUCCESS"),
    }


def test_rerun_replaces_published_csv(spark, tmp_path):
    for run, count in enumerate([3, 2]):
        rows = sites(*[{"location": 'Île "A",\nB'}] * count)
        input_dir = append_to_tables(
            tmp_path / f"in{run}", site_rows=rows, geocoder_replies=[]
        )
        queries.clean_inventory(spark, input_dir, tmp_path / "out")
    csv_rows = read_csv_rows(
        Path(Published(spark, tmp_path / "out").current()).glob("csv/*.csv")
    )
    assert [(row["upload_id"], row["location"]) for row in csv_rows] == [
        ("1", 'Île "A",\nB')
    ] * 2


def test_rules_support_alternate_coordinate_and_dimension_formats(spark):
    rows = sites(
        {"latitude": None, "coordinates": "12.9, 77.6", "dimensions": "30 x 15"}
    )
    rules = replace(DEFAULT_RULES, longitude_first=False, read_crossed_sizes=True)
    parsed_df = inventory.parse_sites(make_df(spark, "site_rows", rows), rules)
    assert parsed_df.select("lat", "lon", "width_ft", "height_ft").collect() == [
        (12.9, 77.6, 30, 15)
    ]


def test_corrects_only_misplaced_rows_in_uploads_with_swapped_coordinates(
    spark, tmp_path
):
    swapped = {"latitude": "77", "longitude": "12"}
    remote = {"latitude": "78", "longitude": "13"}
    rows = sites(
        swapped, swapped, {}, remote, {"upload_id": 2}, {"upload_id": 2, **swapped}
    )
    input_dir = append_to_tables(
        tmp_path, site_rows=rows, places=[{"place_id": 1, "lat": 12.001, "lon": 77.0}]
    )
    audit_df = queries.audit_coordinate_order(spark, input_dir)
    assert values(audit_df, *audit_df.columns) == {
        1: (4, 1, 2, "swapped"),
        2: (2, 1, 1, "unknown"),
    }
    corrected_df = queries.correct_swapped_positions(spark, input_dir)
    assert values(corrected_df, "row_id", "lat", "lon", "confirmed") == {
        0: (12, 77, True),
        1: (12, 77, True),
        3: (13, 78, False),
    }


def as_raw_row(record):
    row = {
        "location": record.get("address"),
        "image_urls": record.get("image_url"),
        **record,
    }
    locality = record.get("locality")
    row.setdefault(
        "area", locality.split(",")[0].strip() if "," in (locality or "") else locality
    )
    return row


def test_file_cleaning_matches_upload_cleaning(spark, data_dir, tmp_path):
    files = read_sample_rows(data_dir, "vendor_files")
    records_by_file = {
        file["file_id"]: model.get_mapped_records(file) for file in files
    }
    records = [
        (key, *item)
        for key, rows in records_by_file.items()
        for item in (rows or {}).items()
    ]
    uploads_dir = append_to_tables(
        tmp_path,
        site_rows=[
            {**as_raw_row(record), "row_id": row_id, "upload_id": file_id}
            for row_id, (file_id, _, record) in enumerate(records)
        ],
        geocoder_replies=read_sample_rows(data_dir, "geocoder_replies"),
    )
    dimensions = {
        row["row_id"]: row
        for row in run_reference_sql("impute_dimensions", uploads_dir)
    }
    rates = {
        row["row_id"]: row for row in run_reference_sql("derive_rates", uploads_dir)
    }

    expected = []
    for site in run_reference_sql("clean_inventory", uploads_dir):
        row_id, _ = site.pop("row_id"), site.pop("upload_id")
        file_id, row_no, record = records[row_id]
        for dimension in ("width", "height"):
            is_imputed = dimensions[row_id][f"{dimension}_source"] in (
                "mean",
                "default",
            )
            if is_imputed and "format_type" not in record:
                site[f"{dimension}_ft"] = None
        if "minimal_price" not in record and rates[row_id]["base_source"] == "default":
            site["base_rate_per_month"] = site["base_rate_per_unit"] = None
            if set(record.get("card_rate_per_month") or "").isdisjoint("0123456789"):
                site["card_rate_per_month"] = site["card_rate_per_unit"] = None
        expected.append({"file_id": file_id, "row_no": row_no, **site})
    assert_same_rows(queries.clean_vendor_files(spark, data_dir), expected)

    metrics_df = queries.vendor_file_metrics(spark, data_dir).withColumnRenamed(
        "file_id", "upload_id"
    )
    expected_metrics = run_reference_sql("cleaning_metrics", uploads_dir)
    processed_df = metrics_df.filter("problem IS NULL AND input_rows > 0")
    assert_same_rows(processed_df.select(*expected_metrics[0]), expected_metrics)
    statuses = values(metrics_df, "upload_id", "status")
    assert {key: status == "FAILED" for key, status in statuses.items()} == {
        key: rows is None for key, rows in records_by_file.items()
    }


def test_all_input_formats_produce_same_csv_with_keep_columns(spark, tmp_path):
    table = [
        ["Code", "GPS", "Photo", "Town", "Price", "Remark", "Secret"],
        ["007", "77.6, 12.9", "p.jpg", "são paulo", "€ 1,200", 'say "hi"', "x"],
    ]
    spec = {
        "rename_mapping": dict(
            zip(
                table[0],
                ["billboard_id", "coordinates", "image_url", "city", "minimal_price"],
            )
        ),
        "keep_columns": ["coordinates", "minimal_price", "Remark", "absent"],
    }
    text = "\r\n".join(
        ",".join('"' + c.replace('"', '""') + '"' for c in row) for row in table
    )
    files = [
        make_vendor_file(
            1, text.encode("utf-8-sig"), spec, original_filename="rates v1.2.csv"
        ),
        make_vendor_file(
            2, text.encode("cp1252"), spec, original_filename="rates v1.2.CSV"
        ),
        make_vendor_file(
            3,
            workbook(build_sheet_xml(table)),
            spec,
            original_filename="rates v1.2.xlsx",
        ),
        make_vendor_file(4, text, "{"),
    ]
    input_dir = append_to_tables(
        tmp_path / "in", vendor_files=files, geocoder_replies=[]
    )
    queries.clean_vendor_files(spark, input_dir, tmp_path / "out")

    version_dir = Path(Published(spark, tmp_path / "out").current())
    first_row, *other_rows = read_csv_rows(
        version_dir.glob("csv/processed_rates v1.2/*/*.csv")
    )
    assert other_rows == [first_row, first_row]
    assert list(first_row) == [*inventory.CLEAN_COLUMNS, "minimal_price", "Remark"]
    columns = ("billboard_id", "lat", "city", "width_ft", "minimal_price", "Remark")
    assert [first_row[name] for name in columns] == [
        "007",
        "12.9",
        "São Paulo",
        "",
        "1200.0",
        'say "hi"',
    ]

    single_file_df = queries.clean_vendor_files(
        spark, input_dir, filename="rates v1.2.CSV"
    )
    assert values(single_file_df, "file_id", "row_no") == {2: 1}
    with pytest.raises(FileNotFoundError):
        queries.clean_vendor_files(spark, input_dir, filename="other.csv")


def test_outputs_use_source_names_and_persist_when_another_file_is_rerun(
    spark, tmp_path
):
    long_stem = "स्थल" * 30
    subdir_by_filename = {
        "Île [1].csv": "processed_Île [1]",
        "Île [1].CSV": "processed_Île [1]",
        "../50% a:b.csv": "processed_..%2F50%25 a%3Ab",
        f"{long_stem}.csv": f"processed_{long_stem[:81]}/%+{long_stem[81:]}",
    }
    out_dir = tmp_path / "out"
    header = "billboard_id,coordinates,image_urls"

    def run_cleaning(site_id, filename=None):
        files = [
            make_vendor_file(
                n, f'{header}\n{site_id},"{n},{n}",p', {}, original_filename=name
            )
            for n, name in enumerate(subdir_by_filename)
        ]
        input_dir = append_to_tables(
            tmp_path / site_id, vendor_files=files, geocoder_replies=[]
        )
        queries.clean_vendor_files(spark, input_dir, out_dir, filename)

    run_cleaning("old")
    run_cleaning("new", filename="Île [1].CSV")
    outputs = values(Published(spark, out_dir).read("outputs"), "file_id", "parts")
    for (file_id, subdir), expected_ids in zip(
        enumerate(subdir_by_filename.values()), [[], ["new"], ["old"], ["old"]]
    ):
        [part] = outputs[file_id]
        assert part.endswith(f"/csv/{subdir}/{file_id}/part-00000.csv")
        assert (out_dir / part).read_text().startswith("billboard_id,lat,lon,")
        assert [
            row["billboard_id"] for row in read_csv_rows([out_dir / part])
        ] == expected_ids
    assert Published(spark, out_dir).superseded() == []

"""Reading a file in splits across many tasks matches reading it whole in a single task.

All test files are synthetic, and some are intentionally malformed.
"""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from signyard.sources import csv_ranges, vendor_files, workbook_parts
from signyard.sources.landing import list_files, open_landing, read_landing
from signyard.sources.vendor_files import (
    audit_files,
    filled_cells,
    open_files,
    open_small_files,
)
from signyard.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    sample_dir,
    read_sample_rows,
    values,
)
from tests.vendor_model import make_vendor_file, workbook


def assert_reads_match(split_df, whole_df):
    split_df = materialize(split_df)
    whole_df = materialize(whole_df)
    assert split_df.dtypes == whole_df.dtypes
    assert_same_rows(audit_files(split_df), audit_files(whole_df))
    assert_same_rows(filled_cells(split_df), filled_cells(whole_df))


def make_fuzzed_csv(rng):
    tokens = [b'"', b'""', b",", b"\n", b"\r\n", b"\r", b"ab", b"N/A", b',"x\ny",']
    tokens += ["é".encode(), "\ufeff".encode()]
    non_utf8_bytes = [b"\x80", b"\x81"]
    prefix = rng.choice([b"", b"\xef\xbb\xbf", b'\xef\xbb\xbf"', b"\n\n"])
    body = rng.choices(
        tokens + non_utf8_bytes, [30] * len(tokens) + [3, 1], k=rng.randrange(40)
    )
    return prefix + rng.choice([b"h" + b"," * 12 + b"\n"] * 4 + [b""]) + b"".join(body)


def make_fuzzed_workbook(rng):
    cells = [
        *(f'<c t="s"><v>{index}</v></c>' for index in range(9)),
        '<c r="E1"><v>1.5</v></c>',
        '<c t="inlineStr"><is><t><![CDATA[</row><row>]]></t></is></c>',
        "<c/><!-- <row> -->",
    ]
    rows, row_number = [], 0
    for _ in range(rng.randrange(25)):
        has_row_number = rng.random() < 0.2
        row_number += rng.randint(1, 3) if has_row_number else 1
        cells_xml = "".join(rng.choices(cells, k=rng.randrange(5)))
        rows.append(
            f'<row r="{row_number}">{cells_xml}</row>'
            if has_row_number
            else f"<row>{cells_xml}</row>"
        )
    texts = ["", "N/A", " Île ", *"abcdef"][: rng.choice([8, 9, 9, 9])]
    shared_strings_xml = "".join(f"<si><t>{text}</t></si>" for text in texts)
    return workbook(
        "".join(rows) + rng.choice([""] * 9 + ["<row>", '<row r="x"/>']),
        shared_strings_xml,
    )


def test_tiny_splits_match_whole_read_for_fuzzed_files(spark, monkeypatch):
    rng = random.Random(1)
    files = [make_vendor_file(file_id, make_fuzzed_csv(rng)) for file_id in range(1500)]
    workbooks = [
        *(make_fuzzed_workbook(rng) for _ in range(60)),
        make_fuzzed_workbook(rng)[:300],
    ]
    files += [
        make_vendor_file(-n, content, original_filename="a.XLSX")
        for n, content in enumerate(workbooks, 1)
    ]
    files_df = make_df(spark, "vendor_files", files)
    monkeypatch.setattr(vendor_files, "RANGE_BYTES", 7)
    assert_reads_match(open_files(files_df), open_small_files(files_df))


@pytest.mark.usefixtures("as_if_large")
def test_split_read_matches_whole_read_for_sample_files(spark, monkeypatch):
    files_df = make_df(
        spark, "vendor_files", read_sample_rows(sample_dir("sf0.01"), "vendor_files")
    )
    monkeypatch.setattr(vendor_files, "RANGE_BYTES", 1500)
    assert_reads_match(open_files(files_df), open_small_files(files_df))


def test_landed_files_are_automatically_split_or_reported_unreadable(
    spark, monkeypatch, tmp_path
):
    edge_cases = ["", "Café,€", '5" pole,"a ""b"", c"', "x\ry,N/A", " ", ",", "short"]
    records = (f'{number},"line one\r\nline, two"' for number in range(3000))
    csv_text = "\r\n".join(
        ["", '" Île ",b', "Ã©,alone valid as UTF-8", *records, *edge_cases]
    )
    suffixes = {"utf-8": b"", "open": b'\n"', "wide": b"\n1,2,3", "neither": b"\n\x81"}
    for name, suffix in suffixes.items():
        (tmp_path / f"{name} 100%.csv").write_bytes(csv_text.encode() + suffix)
    (tmp_path / "cp1252 100%.csv").write_bytes(csv_text.encode("cp1252"))
    (tmp_path / "small 100%.csv").write_text("a\n1")

    monkeypatch.setattr(vendor_files, "RANGE_BYTES", 5000)
    chunks_df = materialize(open_landing(spark, tmp_path))
    assert_reads_match(chunks_df, open_small_files(read_landing(spark, tmp_path)))
    name = F.substring_index("original_filename", " ", 1)
    files_df = chunks_df.filter("chunk_no = 0").withColumn("name", name)
    assert values(files_df, "name", "filled_cells", "unreadable") == {
        "utf-8": (6009, None),
        "cp1252": (6009, None),
        "small": (1, None),
        "open": (None, "ends inside quotes"),
        "wide": (None, "a record has more cells than the header"),
        "neither": (None, "neither UTF-8 nor Windows-1252"),
    }


def test_single_multiline_csv_is_parsed_across_partitions(spark, tmp_path):
    path = tmp_path / "a.csv"
    file_metadata = {
        "file_id": 1,
        "path": str(path),
        "size": path.write_text('1,"a\nb\nc"\n' * 4000),
    }
    files_df = make_df(spark, "file_id long, path string, size long", [file_metadata])
    batches_df = csv_ranges.csv_runs(files_df, tmp_path.as_uri(), 1003)
    counts_df = batches_df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.expr("sum(size(rows)) AS n")
    )
    partition_sizes = values(counts_df, "task", "n").values()
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 6


def test_workbook_shared_strings_are_never_fully_loaded_into_memory(tmp_path):
    num_strings, uri = 60_000, tmp_path.as_uri()
    rows_xml = "".join(
        f'<row><c t="s"><v>{index}</v></c></row>' for index in range(0, num_strings, 20)
    )
    shared_strings_xml = "".join(
        f"<si><t>{index:0200}</t></si>" for index in range(num_strings)
    )
    (tmp_path / "a.xlsx").write_bytes(workbook(rows_xml, shared_strings_xml))

    tracemalloc.start()
    fragments = list(
        workbook_parts._split_workbook(
            uri, uri, 1 << 16, {"path": f"{tmp_path}/a.xlsx"}
        )
    )
    string_parts = (part for part in fragments if part["tag"] == "si")
    checksum = sum(
        int(item["text"])
        for part in string_parts
        for item in workbook_parts._parse_shared_strings(uri, part)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        checksum == sum(range(num_strings)) and peak_bytes < len(shared_strings_xml) / 8
    )


def test_list_files_recurses_and_includes_hidden_and_empty_files(spark, tmp_path):
    sizes = {"top.csv": 3, "_a/.b/c/_deep.csv": 0, "_a/empty.csv": 0}
    sizes |= {f"vendor_id={number}/x.csv": number for number in range(20)}
    for name, size in (sizes | {"_a/_SUCCESS": 0}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x" * size)
    listed_sizes = values(list_files(spark, tmp_path.as_uri()), "path", "size")
    assert listed_sizes == {f"{tmp_path}/{name}": size for name, size in sizes.items()}
    with pytest.raises(FileNotFoundError):
        list_files(spark, (tmp_path / "absent").as_uri())

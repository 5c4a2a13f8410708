"""Helpers for building small test tables and comparing results regardless of row order."""

import csv
import json
import math
import os
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signyard import plain_sql
from signyard.operators.calls import CallPolicy, Service
from signyard.sources.tables import SCHEMAS, get_table_path

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
SERIAL_POLICY = CallPolicy(delay_seconds=0, concurrency=1)


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def minutes_after_start(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def _to_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, table_or_schema: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema or a DDL schema. Missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(SCHEMAS.get(table_or_schema, table_or_schema), rows)
    )


def append_to_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(get_table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write and then rename, so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_rows(paths: Iterable[Path]) -> list[dict]:
    """Read UTF-8 CSV files with header rows using the standard library parser."""
    rows = []
    for path in paths:
        with path.open(encoding="utf-8", newline="") as stream:
            rows += csv.DictReader(stream)
    return rows


def values(df: DataFrame, key_column: str, *columns: str) -> dict:
    """Map each key to a column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = collect_rows(df)
    values_by_key = {
        row[key_column]: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} is not unique"
    return (
        values_by_key
        if len(columns) > 1
        else {key: value for key, (value,) in values_by_key.items()}
    )


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run a job's reference SQL query in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(get_table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(plain_sql.build_query(name))).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert rows are equal as multisets, ignoring float rounding and profile JSON formatting."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in expected_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"(found, expected) {mismatches} in {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows = [
        {**row, "profile": _normalize_json(row["profile"])} if "profile" in row else row
        for row in rows
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            round(value, 7) for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-7)
    return actual == expected


def haversine_metres(a: dict, b: dict) -> float:
    """Return the haversine distance in metres between two rows with ``lat`` and ``lon``."""
    lat_a = math.radians(a["lat"])
    lat_b = math.radians(b["lat"])
    lon_term = math.sin(math.radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_crashing_service(service: Service, **crash_on: object) -> Service:
    """Wrap a service so it kills its worker whenever a request matches ``crash_on``."""
    original_call = service.call

    def call(request: dict, attempt: int) -> tuple:
        if crash_on.items() <= request.items():
            os._exit(1)
        return original_call(request, attempt)

    return Service(call, service.prepare)


def inspect_during_request(
    marker_dir: Path,
    service: Service,
    job: Callable,
    inspect_fn: Callable,
    **pause_on: object,
) -> tuple:
    """Run ``job`` with the service, pausing a request matching ``pause_on`` to call ``inspect_fn``.

    Return the inspection result (None if no request matched) and the job's result.
    """
    original_call = service.call
    arrival_marker = marker_dir / "arrived"
    release_marker = marker_dir / "released"

    def call(request: dict, attempt: int) -> tuple:
        if pause_on.items() <= request.items():
            arrival_marker.touch()
            while not release_marker.exists():
                time.sleep(0.02)
        return original_call(request, attempt)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, Service(call, service.prepare))
        try:
            while not (arrival_marker.exists() or future.done()):
                time.sleep(0.02)
            observed = inspect_fn() if arrival_marker.exists() else None
        finally:
            release_marker.touch()
        return observed, future.result()


def make_sites_with_coordinates(count: int) -> list[dict]:
    """Build a single sheet of site rows that the dry-run service accepts."""
    site = {"sheet_id": 1, "lat": 1.0, "lon": 2.0}
    return [
        {"row_id": row_id, "billboard_id": str(row_id), **site}
        for row_id in range(count)
    ]


class CallLog:
    """Records every service call in a directory shared by the executors."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def watching(self, service: Service, *keys: str) -> Service:
        folder, original_call = self.folder, service.call

        def call(request: dict, attempt: int) -> tuple:
            (folder / uuid.uuid4().hex).write_text(
                json.dumps([request[key] for key in keys])
            )
            return original_call(request, attempt)

        return Service(call, service.prepare)

    def calls(self) -> list[list]:
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]

    def repeated(self) -> list[list]:
        return [
            list(key)
            for key, count in Counter(map(tuple, self.calls())).items()
            if count > 1
        ]

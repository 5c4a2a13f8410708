"""Streaming results match batch results across input splits, reordering, restarts and replays."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from signyard.plans.cleaning.queries import clean_vendor_files
from signyard.plans.profiles.rehearsal import make_dry_run_service
from signyard.plans.profiles.store import ProfileStore
from signyard.plans.runs.progress import get_current_progress
from signyard.sources.keyed import KeyedTable
from signyard.sources.tables import stream_table
from signyard.sources.workspace import get_shared_root
from signyard.streaming import queries
from signyard.streaming.files import FileCleaningStream
from signyard.streaming.links import LinkSyncStream
from signyard.streaming.profiles import EnrichmentStream
from signyard.streaming.progress import ProgressStream
from tests import vendor_model as model
from tests.support import (
    SERIAL_POLICY,
    CallLog,
    assert_same_rows,
    append_to_tables,
    make_crashing_service,
    make_df,
    inspect_during_request,
    minutes_after_start,
    make_sites_with_coordinates,
    collect_rows,
    read_sample_rows,
    run_reference_sql,
    values,
)

SOURCES = {
    queries.stream_dedup_sites: "site_rows",
    queries.stream_profile_enrichment: "site_inventory",
    queries.stream_profile_upserts: "profile_replies",
    queries.stream_link_sync: "listings",
    queries.stream_live_progress: "log_lines",
    queries.stream_issue_counts: "log_lines",
}


def write_table_in_batches(source_dir, table_name, target_dir, num_batches):
    """Write the table in shuffled batches, yielding the data directory after each."""
    for name in ("profile_store", "geocoder_replies"):
        append_to_tables(target_dir, **{name: read_sample_rows(source_dir, name)})
    rows = read_sample_rows(source_dir, table_name)
    random.Random(7).shuffle(rows)
    for batch_index in range(num_batches):
        yield append_to_tables(
            target_dir, **{table_name: rows[batch_index::num_batches]}
        )


@pytest.fixture
def crash_after_next_upsert(monkeypatch):
    """Return a function that injects a crash between the next upsert and its checkpoint commit."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, df):
        monkeypatch.setattr(KeyedTable, "upsert", original_upsert)
        original_upsert(table, df)
        raise OSError("crash")

    return lambda: monkeypatch.setattr(KeyedTable, "upsert", upsert_and_crash)


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_stream_matches_batch_after_reordering_restarts_and_replays(
    spark, awkward_dir, tmp_path, job, crash_after_next_upsert
):
    for index, input_dir in enumerate(
        write_table_in_batches(awkward_dir, SOURCES[job], tmp_path / "in", 3)
    ):
        if index == 1:
            crash_after_next_upsert()
            with pytest.raises(StreamingQueryException):
                job(spark, input_dir, tmp_path / "out")
        else:
            result_df = job(spark, input_dir, tmp_path / "out")
    assert_same_rows(result_df, run_reference_sql(job.__name__, awkward_dir))


def test_keeps_latest_processed_file_per_filename(spark, awkward_dir, tmp_path):
    for input_dir in write_table_in_batches(
        awkward_dir, "vendor_files", tmp_path / "in", 3
    ):
        result_df = queries.stream_clean_vendor_files(
            spark, input_dir, tmp_path / "out"
        )

    files = sorted(
        read_sample_rows(awkward_dir, "vendor_files"),
        key=lambda file: file["uploaded_at"],
    )
    processed_files = [
        file for file in files if model.get_mapped_records(file) is not None
    ]
    latest_by_name = {file["original_filename"]: file for file in processed_files}
    latest_by_id = {file["file_id"]: file for file in latest_by_name.values()}
    expected = [
        {
            name: {**latest_by_id[site["file_id"]], **site}[name]
            for name in result_df.columns
        }
        for site in collect_rows(clean_vendor_files(spark, awkward_dir))
        if site["file_id"] in latest_by_id
    ]
    assert_same_rows(result_df, expected)
    reports_df = FileCleaningStream(spark, tmp_path / "out").reports()
    assert reports_df.filter("problem IS NOT NULL").count() == len(files) - len(
        processed_files
    )


def test_redelivered_files_are_deduplicated_and_supersede_old_batch(
    spark, awkward_dir, tmp_path
):
    append_to_tables(
        tmp_path / "in",
        geocoder_replies=read_sample_rows(awkward_dir, "geocoder_replies"),
    )
    files = read_sample_rows(awkward_dir, "vendor_files")
    results = []
    for _ in range(2):
        input_dir = append_to_tables(tmp_path / "in", vendor_files=files)
        results.append(
            queries.stream_clean_vendor_files(spark, input_dir, tmp_path / "out")
        )
    assert not results[0].isEmpty()
    assert_same_rows(*results)
    batch_dirs = {Path(file).parent for file in results[1].inputFiles()}
    assert [path.name for path in batch_dirs if path.parent.name == "sites"] == [
        "00000002-batch1"
    ]


def test_micro_batch_replay_does_not_repeat_service_calls(
    spark, tmp_path, crash_after_next_upsert
):
    call_log = CallLog(tmp_path / "calls")
    service = call_log.watching(make_dry_run_service(), "row_ids")
    store = ProfileStore(spark, tmp_path / "store")
    site = {"sheet_id": 1, "lat": 1.0, "lon": 2.0}
    rows = [
        {**site, "row_id": row_id, "billboard_id": str(row_id)} for row_id in range(45)
    ]
    input_dir = append_to_tables(tmp_path / "in", site_inventory=rows[:25])

    def run_stream(service=service):
        sites_df = stream_table(spark, input_dir, "site_inventory")
        job = EnrichmentStream(spark, tmp_path / "out")
        job.start(sites_df, service, store, policy=SERIAL_POLICY).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream(make_crashing_service(service, batch_num=3))
    crash_after_next_upsert()
    with pytest.raises(StreamingQueryException):
        run_stream()
    append_to_tables(tmp_path / "in", site_inventory=rows[25:])
    run_stream()
    assert sorted(row_id for [batch] in call_log.calls() for row_id in batch) == list(
        range(45)
    )
    assert max(len(batch) for [batch] in call_log.calls()) == 10
    assert store.read().count() == 45


def test_large_file_is_stored_and_reported_incrementally(spark, tmp_path):
    input_dir = append_to_tables(
        tmp_path / "in", site_inventory=make_sites_with_coordinates(48)
    )
    store = ProfileStore(spark, tmp_path / "store")
    job = EnrichmentStream(spark, tmp_path / "out")

    def run_stream(service):
        sites_df = stream_table(spark, input_dir, "site_inventory")
        query = job.start(
            sites_df, service, store, None, SERIAL_POLICY, "1 second", max_rows=32
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def count_rows():
        return store.read().count(), job.results().count()

    counts, _ = inspect_during_request(
        tmp_path, make_dry_run_service(), run_stream, count_rows, batch_id="batch1-1-1"
    )
    assert counts in [(32, 32), (38, 32)] and count_rows() == (48, 48)
    assert (
        values(job.results().groupBy("micro_batch").count(), "micro_batch", "count")[0]
        == 32
    )


def test_link_sync_prunes_store_partitions_for_small_batches(spark, tmp_path):
    store = ProfileStore(spark, tmp_path / "store")
    store.seed(
        make_df(spark, "profile_store", ({"billboard_id": str(n)} for n in range(200)))
    )
    corrupted_count = 0
    for file in (tmp_path / "store").glob("*/*/*/*.parquet"):
        if "7" not in pq.ParquetFile(file).read()["billboard_id"].to_pylist():
            # Corrupted on purpose, so that any read of another partition fails.
            corrupted_count += bool(file.write_bytes(b"not Parquet"))

    input_dir = append_to_tables(
        tmp_path / "in", listings=[{"id": "L1", "source_iid": "7"}]
    )
    job = LinkSyncStream(spark, tmp_path / "out")
    job.start(stream_table(spark, input_dir, "listings"), store).awaitTermination()
    assert corrupted_count == 14
    assert values(store.read(job.matched()), "billboard_id", "market_id") == {"7": "L1"}


def test_progress_state_scales_with_gaps_not_line_count(spark, tmp_path):
    def make_log_row(line_no):
        texts = [
            "",
            f"BATCH >>> success: {line_no}",
            f"PROGRESS >>> processed: {2**60 + line_no}",
        ]
        return {
            "run_id": 1,
            "line_no": line_no,
            "ts": minutes_after_start(0),
            "line": texts[line_no % 3],
        }

    job = ProgressStream(spark, tmp_path / "out")
    input_rows = []
    line_numbers_with_gap = [*range(100, 30_000), *range(40_000, 70_000), 106]
    for line_numbers, expected_intervals in [
        (line_numbers_with_gap, [[100, 30_000, 40_000, 65_536], [0, 4464]]),
        (range(-2, 50_000), [[65_534, 65_536], [0, 65_536], [0, 4464]]),
    ]:
        input_rows += map(make_log_row, line_numbers)
        input_dir = append_to_tables(
            tmp_path / "in", log_lines=map(make_log_row, line_numbers)
        )
        job.start(stream_table(spark, input_dir, "log_lines")).awaitTermination()
        state_df = spark.read.format("statestore").load(
            f"{tmp_path}/out/stream_checkpoint"
        )
        blocks = state_df.orderBy("key").select("value.groupState.seen").collect()
        assert [block.seen for block in blocks] == expected_intervals
        assert_same_rows(
            job.counters(),
            get_current_progress(make_df(spark, "log_lines", input_rows)),
        )


def test_unmatched_source_ids_are_reported(spark, data_dir, tmp_path):
    queries.stream_link_sync(spark, data_dir, tmp_path)
    expected = Counter(
        row["source_iid"] for row in run_reference_sql("unmatched_listings", data_dir)
    )
    assert (
        values(LinkSyncStream(spark, tmp_path).unmatched(), "source_iid", "listings")
        == expected
    )


def test_processing_time_stream_keeps_running_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    def list_scratch_tables():
        return set(Path(get_shared_root(spark).removeprefix("file:")).glob("scratch-*"))

    def append_listing(listing_id):
        return append_to_tables(
            tmp_path / "in", listings=[{"id": listing_id, "source_iid": "A"}]
        )

    store = ProfileStore(spark, tmp_path / "store")
    store.seed(make_df(spark, "profile_store", [{"billboard_id": "A"}]))
    initial_tables = list_scratch_tables()
    listings_df = stream_table(spark, append_listing("L2"), "listings")
    query = LinkSyncStream(spark, tmp_path / "out").start(
        listings_df, store, "1 second"
    )
    try:
        for listing_id, expected_market_id in [("L1", "L2"), ("L3", "L3")]:
            append_listing(listing_id)
            query.processAllAvailable()
            assert values(store.read(), "billboard_id", "market_id") == {
                "A": expected_market_id
            }
    finally:
        query.stop()
    assert list_scratch_tables() == initial_tables

"""Edge-case tests for the reporting jobs, with hand-computed expected results.

All rows, log lines and service replies are synthetic.
"""

import json
from datetime import date

import pytest

from signyard.jobs import discover_jobs
from signyard.sources.tables import SCHEMAS
from tests.support import append_to_tables, minutes_after_start, collect_rows

JOBS = discover_jobs()
LOG_PREFIX = "09:15:02.120 | INFO    | Flow - "


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes input tables and returns a job runner.

    The runner takes a job name and returns the job's rows as sorted tuples.
    """

    def make_job_runner(**tables):
        input_dir = append_to_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()) | tables)

        def run_job(job_name):
            result_df = JOBS[job_name](spark, input_dir)
            rows = (tuple(row.values()) for row in collect_rows(result_df))
            return sorted(
                rows, key=lambda row: [(value is not None, value) for value in row]
            )

        return run_job

    return make_job_runner


def table(columns, *rows, numbered_by=None, **shared):
    """Build row dicts from tuples, with shared defaults and an optional 1-based index column."""
    return [
        ({numbered_by: row_no} if numbered_by else {})
        | shared
        | dict(zip(columns.split(), row))
        for row_no, row in enumerate(rows, start=1)
    ]


def make_raw_rows(columns, *rows, **shared):
    return table(
        columns, *rows, numbered_by="row_id", upload_id=1, vendor_id=1, **shared
    )


def make_sheet_rows(columns, *rows):
    return table(columns, *rows, numbered_by="row_id", sheet_id=1)


def log(*lines, run_id=1):
    """Build log rows for one run, a minute apart and duplicated to simulate redelivery."""
    rows = (
        (line, minutes_after_start(line_no))
        for line_no, line in enumerate(lines, start=1)
    )
    return table("line ts", *rows, numbered_by="line_no", run_id=run_id) * 2


def address(formatted_address, *components, status="OK"):
    address_components = [
        {"long_name": name, "types": types.split()} for name, types in components
    ]
    result = {
        "formatted_address": formatted_address,
        "address_components": address_components,
    }
    return json.dumps(
        {"status": status, "results": [result, {"formatted_address": "second"}]}
    )


def make_geocoder_replies(*replies):
    columns = "lat body http_status fetched_at"
    shared = {"lon": 0.5, "http_status": 200, "fetched_at": minutes_after_start(1)}
    return table(columns, *replies, numbered_by="reply_id", **shared)


def test_site_standardization_and_default_counts(given):
    run_job = given(
        site_rows=make_raw_rows(
            "billboard_id format_type lighting_type quantity frequency_per_minute",
            ("\xa0A", "Skywalk", " led ", "0.5", None),
            ("A ", "Other", "x", "9", "9"),
            ("a", " Sky walk", "semi-lit", "-2.9", "1e1"),
            (" ", "Digital OOH", None, "1e30", "0"),
            (None, "Other", "x", "9", "9"),
            ("b", None, "non lit", "two", "often"),
        )
    )
    assert run_job("standardize_sites") == [
        (1, "", 4, 1, "Digital_OOH", None),
        (1, "A", 1, 2, "Gantry", "Digital"),
        (1, "a", 3, 1, "_Sky_walk", "Semi-Lit"),
        (1, "b", 6, 1, None, "Unlit"),
    ]
    expected_counts = [
        (1, 1, 10, True),
        (3, -2, 10, False),
        (4, 1, 0, True),
        (6, 1, 0, False),
    ]
    assert run_job("default_counts") == expected_counts


def test_quarantined_sites_and_vendor_scorecard(given):
    run_job = given(
        site_rows=make_raw_rows(
            "billboard_id image_urls latitude longitude dimensions minimal_price",
            (None, None, None, None),
            ("A", " NONE ", None, None),
            (" A", "p", "1", "2"),
            ("B", "p", "0", "0.0"),
            ("C", "[ ]", "0", "200", "2W x 3H", None),
            ("D", "p", "1", "2", None, "5"),
        )
    )
    assert run_job("quarantine_rejected_sites") == [
        (1, 1, None, "no_id", None),
        (2, 1, "A", "no_image", None),
        (3, 1, "A", "duplicate", 2),
        (4, 1, "B", "no_coordinates", None),
    ]
    assert run_job("vendor_quality_scorecard") == [
        (1, 1, 6, 1, 1, 1, 1, 2, 1, 1, 2 / 6)
    ]


def test_addresses_use_latest_geocoder_reply(given):
    components = [
        ("Old", "locality"),
        ("Pune", "route locality"),
        ("Camp", "neighborhood"),
    ]
    run_job = given(
        geocoder_replies=make_geocoder_replies(
            (1, address("stale")),
            (1, address("1 High St", *components, ("Lane", "route"), ("", "route"))),
            (2, address("lost"), 500, minutes_after_start(2)),
            (2, address("earlier")),
            (3, address("denied", status="ok")),
        ),
        site_inventory=make_sheet_rows(
            "lat lon city area",
            (1, 0.5, "x", "Own"),
            (2, 0.5, " y", ""),
            (1, None, None, None),
        ),
        site_rows=make_raw_rows(
            "coordinates location city district",
            ("0.5,1", "\t", " navi-mumbai o'NEIL", None),
            ("0.5,2", "", None, "kept"),
            (None, " ", "2nd", ""),
            ("0.5,1", "here"),
        ),
    )
    assert run_job("parse_addresses") == [
        (1, 0.5, True, "1 High St", "Pune", "Camp", ""),
        (2, 0.5, False, None, None, None, None),
        (3, 0.5, False, None, None, None, None),
    ]
    assert run_job("enrich_addresses") == [
        (1, "1 High St", "Pune", "Camp", "Own"),
        (2, None, " y", "", ""),
        (3, None, None, None, None),
    ]
    assert run_job("backfill_locations") == [
        (1, " Navi-Mumbai O'Neil", " Navi-Mumbai O'Neil", "1 High St", True),
        (2, None, "kept", None, True),
        (3, "2Nd", "", " ", False),
        (4, None, None, "here", False),
    ]


def test_gazetteer_address_lookup(given):
    places = table(
        "lat lon name street area city",
        (10.002, 20, "Far", "A St", "a", "b"),
        (10.001, 20, "Mill", "", "Camp", "Pune"),
        (10.001, 20, "Twin", "B St", "c", "d"),
        (0, -179.9995, None, None, None, None),
        numbered_by="place_id",
    )
    sites = make_sheet_rows(
        "lat lon", (10, 20), (10, 20), (10.005, 20), (0, 179.9995), (None, 20)
    )
    assert given(places=places, site_inventory=sites)("gazetteer_addresses") == [
        (0, 179.9995, None, None, None, None),
        (10, 20, "Near Mill, Camp, Pune", "Pune", "Camp", ""),
    ]


def test_category_fixes_and_suggestions(given):
    entries = [
        ("Void", " "),
        ("Pole", "1"),
        ("Pale", "2"),
        ("Pole", " 3 "),
        ("Pole", None),
    ]
    run_job = given(
        category_entries=table("name category_id", *entries, numbered_by="entry_id"),
        site_inventory=make_sheet_rows(
            "format_type sheet_id",
            ("Pile",),
            ("Pile",),
            ("Pile", 2),
            ("P O L E",),
            ("Vessel",),
        ),
    )
    assert run_job("merge_category_fixes") == [("Pale", "2", 2, 1), ("Pole", "3", 1, 2)]
    expected_suggestions = [
        ("Pile", 2, 3, "Pale", "2", 1),
        ("Vessel", 1, 1, None, None, None),
    ]
    assert run_job("suggest_categories") == expected_suggestions


def test_batch_outcomes_retry_queue_and_service_reliability(given):
    results = table(
        "billboard_id status error",
        ("a", "error", "first"),
        ("a", "success"),
        (None, None),
        ("b", "Success", "odd"),
        ("b", "error", "fourth"),
    )
    body = json.dumps({"results": results})
    replies = table(
        "sheet_id attempt http_status body received_at",
        (1, 1, 503, body, minutes_after_start(-1)),
        (1, 2, 200, body, minutes_after_start(0)),
        (2, 1, None, None, minutes_after_start(0)),
        (2, 2, 200, body[:-1], minutes_after_start(0)),
        batch_num=1,
    )
    sites = make_sheet_rows(
        "billboard_id sheet_id", ("a",), (None,), ("b",), ("c",), ("old",), ("a", 2)
    )
    store_rows = [{"billboard_id": "old"}]
    run_job = given(
        site_inventory=sites, profile_replies=replies * 2, profile_store=store_rows
    )
    assert run_job("batch_outcomes") == [
        (1, 1, 4, False, 1, 4, ["first", "Unknown error", "odd"]),
        (2, 1, 1, True, 0, 1, []),
    ]
    assert run_job("build_retry_queue") == [
        (2, 1, 1, None, "rejected", "Unknown error"),
        (3, 1, 1, "b", "rejected", "odd"),
        (4, 1, 1, "c", "unanswered", None),
        (6, 2, 1, "a", "batch_failed", None),
    ]
    assert run_job("service_reliability") == [
        (date(2025, 2, 28), 1, 0, 0, 1, 0, 0, 0),
        (date(2025, 3, 1), 3, 1, 1, 0, 1, 2, 1),
    ]


def test_link_status_and_site_funnel(given):
    run_job = given(
        profile_store=table(
            "billboard_id profile market_id organization_id",
            ("a", "{}", "L1", " "),
            ("b", "junk", "L1", ""),
            ("c", None, None, ""),
            synced_at=minutes_after_start(1),
        ),
        listings=table(
            "id source_iid", ("L1", "a"), ("L2", "a"), ("L3", "b"), ("L4", "c")
        ),
        site_inventory=make_sheet_rows(
            "billboard_id sheet_id", *"aabcA", ("",), (None, 2)
        ),
    )
    assert run_job("link_coverage") == [(3, 4, 1, 1, 1)]
    assert run_job("profile_link_status") == [
        ("a", True, " ", "L1", True, minutes_after_start(1)),
        ("b", True, "", "L1", True, minutes_after_start(1)),
        ("c", False, "", "Not Set", False, None),
    ]
    assert run_job("site_funnel") == [(1, 4, 2, 3, 2, 1), (2, 0, 0, 0, 0, 0)]


def test_last_log_entries_exclude_progress_lines(given):
    entries = [f"{LOG_PREFIX}m{index}" for index in range(52)]
    lines = log("bare", *entries, f"{LOG_PREFIX}Step 2 Progress", "  x ") + log(
        " bare", run_id=2
    )
    rows = given(log_lines=lines)("last_log_entries")
    assert len(rows) == 51
    assert rows[0] == (1, 1, 53, "09:15:02.120", "INFO", "Flow", "m51", "x")
    assert rows[49] == (1, 50, 4, "09:15:02.120", "INFO", "Flow", "m2", "")
    assert rows[50] == (2, 1, 1, "", "RAW", "System", "bare", "")


def test_step_metrics_and_durations(given):
    metrics_line = (
        "INFO >>> Step 2 Progress | no colon | geo_hits2x : a:b | geo_hits2x:"
    )
    step_1 = ">>> Step 1: Ids"
    step_2 = ">>> Step 2: Places"
    run_job = given(
        log_lines=log(step_1, step_2) + log(step_1, metrics_line, step_2, run_id=2),
        run_history=[{"run_id": 1, "exit_code": 1, "end_time": minutes_after_start(9)}],
    )
    assert run_job("extract_step_metrics") == [
        (2, 2, 2, "Step 2 Progress", "geo_hits2x", "Geo Hits2X", "a:b", True),
        (2, 2, 3, "Step 2 Progress", "geo_hits2x", "Geo Hits2X", "", True),
    ]
    assert run_job("step_duration_stats") == [
        ("Step 1: Ids", 2, 2, 0, 0, 90, 90, 120),
        ("Step 2: Places", 2, 0, 1, 1, None, None, None),
    ]


def test_issue_classification_and_run_facts(given):
    facts = [
        "View at https:// no",
        "View at https://a.example/1.. now",
        "View at https://b",
    ]
    facts += [
        "Saving Output: a.csv",
        "Saving Output: b.csv... c...",
        "x >>> y FLOW_RUN_ID >>> z",
    ]
    issues = [" WARNING ", "ERROR, Retrying", "error", *["an Exception"] * 10]
    run_job = given(
        log_lines=log(*issues) + log(*facts, "PIPELINE_COMPLETE >>>", run_id=2)
    )
    assert run_job("classify_issues") == [
        (1, 1, "warning", "WARNING", 0, False),
        (1, 2, "retry", "ERROR, Retrying", 1, False),
        *((1, line_no, "error", "an Exception", 1, True) for line_no in range(4, 14)),
    ]
    assert run_job("extract_run_facts") == [
        (1, None, None, None, False),
        (2, "https://a.example/1", "b.csv", "y FLOW_RUN_ID", True),
    ]


def test_task_progress_and_recent_tasks(given):
    task = "process_batch_task-1"
    history = table(
        "parent_run_id name state_name start_time",
        (None, "flow", "Paused"),
        (None, "flow", None),
        (1, task, "Completed", minutes_after_start(1)),
        (1, task, "Completed", minutes_after_start(1)),
        (1, task, None, None),
        (1, "other", "completed", minutes_after_start(2)),
        *[(99, task, "Running", None)] * 11,
        numbered_by="run_id",
    )
    run_job = given(run_history=history)
    assert run_job("task_progress") == [
        (1, 3, 2, 66, False, True, False, False, True),
        (2, 0, 0, None, False, False, False, False, False),
    ]
    assert run_job("recent_tasks") == [
        (1, 1, 6, "other", "completed", minutes_after_start(2), False),
        (1, 2, 3, task, "Completed", minutes_after_start(1), True),
        (1, 3, 4, task, "Completed", minutes_after_start(1), True),
        (1, 4, 5, task, None, None, False),
        *((99, rank, 6 + rank, task, "Running", None, False) for rank in range(1, 11)),
    ]


def test_upload_changes_and_site_ids_shared_across_vendors(given):
    run_job = given(
        site_rows=make_raw_rows(
            "upload_id uploaded_at billboard_id coordinates minimal_price format_type vendor_id",
            (2, minutes_after_start(1), "7", "2,1", "5"),
            (2, minutes_after_start(1), "moved", "2,1", "5"),
            (2, minutes_after_start(1), "gone", "2,1", "5"),
            (1, minutes_after_start(2), "7", "2,1.00000001", "5"),
            (1, minutes_after_start(2), "moved", "3,1", "6", "Pole"),
            (1, minutes_after_start(2), "007", "2,1", "7"),
            (3, minutes_after_start(2), " 7", None, None, None, 2),
            file_name="a.csv",
            image_urls="p",
        )
    )
    assert run_job("upload_changes") == [
        (1, "007", 2, "added", [], None, 7),
        (1, "gone", 2, "removed", [], 5, None),
        (1, "moved", 2, "changed", ["lon", "format_type", "base_rate_per_month"], 5, 6),
    ]
    assert run_job("shared_site_ids") == [("7", 2, 3, 3, 2)]


def test_sheet_statistics_and_distributions(given):
    run_job = given(
        site_inventory=make_sheet_rows(
            "locality width_ft format_type lighting_type sheet_id",
            ("", 0, "nan", None),
            ("a", 5, "b", None),
            ("A", None, "B", None),
            ("a", 10, "nan", "x"),
            (None, None, None, None, 2),
        )
    )
    assert run_job("sheet_statistics") == [(1, 4, 3, 5, None), (2, 1, 0, None, None)]
    assert run_job("value_distribution") == [
        (1, "format_type", "B", 1, 2),
        (1, "format_type", "b", 1, 3),
        (1, "format_type", "nan", 2, 1),
        (1, "lighting_type", "x", 1, 1),
    ]


def test_edge_case_profiles_preserve_json_values(given):
    long_decimal = "0.12345678901234567890123456789012345678901"
    nested_json = f'{{"title":"T, 1e999","profile":"x","n":[-1E+400,{long_decimal},7]}}'
    profiles = [r'"a\"b"', '"{}"', "1e400", long_decimal, nested_json, "true", "null"]
    results = ",".join(f'{{"status":"s","profile": {profile}}}' for profile in profiles)
    reply = {"sheet_id": 1, "batch_num": 1, "attempt": 1, "http_status": 200}
    run_job = given(profile_replies=[reply | {"body": f'{{"results":[{results}]}}'}])
    actual = [row[-2:] for row in run_job("flatten_profile_replies")]
    assert [profile or "null" for profile, _ in actual] == profiles
    assert [title for _, title in actual] == [None] * 4 + ["T, 1e999", None, None]


def test_listing_retry_applies_only_to_blocked_sheets(given):
    run_job = given(
        category_entries=table(
            "name category_id saved_at",
            ("Pole", "corrected", minutes_after_start(1)),
            ("Pole", "shipped"),
            ("wall", "older"),
            ("Wall", "newer"),
            ("wall", "still older", minutes_after_start(1)),
            ("Bus Stop", "added", minutes_after_start(1)),
            numbered_by="entry_id",
        ),
        site_inventory=make_sheet_rows(
            "format_type sheet_id",
            ("Pole", 1),
            ("Pole", 2),
            ("bus_stop", 2),
            ("WALL", 3),
            ("Sky  Ship", 3),
            (None, 3),
        ),
    )
    assert run_job("retry_blocked_listings") == [
        (1, 1, 1, True, "shipped", "shipped", None),
        (2, 2, 2, True, "shipped", "corrected", None),
        (3, 2, 2, True, None, "added", None),
        (4, 3, 2, False, "newer", "newer", None),
        (5, 3, 2, False, None, None, "Sky_Ship"),
        (6, 3, 2, False, None, None, None),
    ]

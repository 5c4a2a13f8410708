"""Test the profile jobs' requests, storage, reports and checkpoint recovery."""

import json
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from signyard.operators.calls import CallPolicy, Reply, Service
from signyard.plans.links.queries import sync_profile_links
from signyard.plans.profiles import (
    batches,
    queries,
    rehearsal,
    results,
    services,
    strict,
)
from signyard.plans.profiles.generation import build_site_profiles
from signyard.plans.profiles.run import ProfileRun, RunOptions, run_profiles
from signyard.plans.profiles.store import LINK_COLUMNS, ProfileStore
from signyard.sources.published import Published
from signyard.sources.tables import SITE_COLUMNS, read_table
from tests import vendor_model as model
from tests.support import (
    SERIAL_POLICY,
    CallLog,
    assert_same_rows,
    append_to_tables,
    make_crashing_service,
    make_df,
    minutes_after_start,
    make_sites_with_coordinates,
    collect_rows,
    sample_dir,
    read_sample_rows,
    run_reference_sql,
    values,
)

NO_DELAY_POLICY = CallPolicy(delay_seconds=0)


def test_payloads_contain_batch_sites_in_order(spark, data_dir):
    sites = {row["row_id"]: row for row in read_sample_rows(data_dir, "site_inventory")}
    expected = defaultdict(list)
    for row in sorted(
        run_reference_sql("plan_profile_batches", data_dir),
        key=lambda row: row["row_id"],
    ):
        if not row["skipped"]:
            site = {name: sites[row["row_id"]][name] for name in SITE_COLUMNS}
            parts = (part.strip() for part in (site["image_urls"] or "").split(","))
            site["image_urls"] = [part for part in parts if part]
            expected[f"{row['sheet_id']}-{row['batch_num']}"].append(site)

    requests_df = queries.build_request_payloads(spark, data_dir)
    actual = values(requests_df, "batch_id", "billboard_ids", "image_urls", "payload")
    assert actual.keys() == expected.keys()
    for batch_id, (ids, image_urls, payload) in actual.items():
        assert json.loads(payload) == {
            "batch_id": batch_id,
            "billboards": expected[batch_id],
        }
        assert ids == [site["billboard_id"] for site in expected[batch_id]]
        assert image_urls == [
            url for site in expected[batch_id] for url in site["image_urls"]
        ]


def test_resume_does_not_resend_or_drop_batches(spark, awkward_dir, tmp_path):
    log = CallLog(tmp_path / "calls")
    replay_service = rehearsal.make_replay_service(
        read_table(spark, awkward_dir, "profile_replies")
    )
    service = log.watching(replay_service, "sheet_id", "batch_num")
    sites_df = read_table(spark, awkward_dir, "site_inventory")
    store = ProfileStore(spark, tmp_path / "store")
    store.seed(read_table(spark, awkward_dir, "profile_store"))
    checkpoint = tmp_path / "checkpoint"
    report_dir = tmp_path / "report"

    partial_run = ProfileRun.start(
        sites_df, store.read(), checkpoint, RunOptions(phases=3)
    )
    partial_run.send(service, store, NO_DELAY_POLICY, stop_after_phase=2)
    with pytest.raises(RuntimeError, match="still has batches"):
        partial_run.finish(report_dir)
    calls_before_stop = len(log.calls())

    mismatches = [
        (sites_df.offset(1), RunOptions()),
        (sites_df, RunOptions(skip_existing=False)),
    ]
    for input_df, options in mismatches:
        with pytest.raises(ValueError, match="differs in"):
            run_profiles(
                input_df, service, store, report_dir, checkpoint, options, resume=True
            )
    report = run_profiles(
        sites_df,
        service,
        store,
        report_dir,
        checkpoint,
        policy=NO_DELAY_POLICY,
        resume=True,
    )
    expected = run_reference_sql("build_profiles", awkward_dir)
    assert_same_rows(report.results.select(*expected[0]), expected)
    assert 0 < calls_before_stop < len(log.calls())
    assert Counter(map(tuple, log.calls())) == {
        (row["sheet_id"], row["batch_num"]): row["calls"]
        for row in run_reference_sql("resume_profile_run", awkward_dir)
    }
    assert all(
        row["pipeline_run"]["resumed_from_checkpoint"]
        for row in collect_rows(report.runs)
    )
    assert ProfileRun.resume(spark, checkpoint) is None


def test_worker_crash_repeats_calls_without_changing_results(
    spark, awkward_dir, tmp_path
):
    replay_service = rehearsal.make_replay_service(
        read_table(spark, awkward_dir, "profile_replies")
    )
    replay = replay_service.call
    crash_marker = tmp_path / "died"

    def crash_once(request, attempt):
        if (request["sheet_id"], request["batch_num"]) == (
            1,
            2,
        ) and not crash_marker.exists():
            crash_marker.write_text(request["batch_id"])
            os._exit(1)
        return replay(request, attempt)

    log = CallLog(tmp_path / "calls")
    store = ProfileStore(spark, tmp_path / "store")
    store.seed(read_table(spark, awkward_dir, "profile_store"))
    report = run_profiles(
        read_table(spark, awkward_dir, "site_inventory"),
        log.watching(Service(crash_once, replay_service.prepare), "batch_id"),
        store,
        tmp_path / "report",
        tmp_path / "checkpoint",
        RunOptions(),
        NO_DELAY_POLICY,
    )
    expected = run_reference_sql("build_profiles", awkward_dir)
    assert_same_rows(report.results.select(*expected[0]), expected)
    assert log.calls().count([crash_marker.read_text()]) > 1


def test_mid_run_crash_preserves_received_replies(spark, tmp_path):
    sites_df = make_df(spark, "site_inventory", make_sites_with_coordinates(400))
    log = CallLog(tmp_path / "calls")
    store = ProfileStore(spark, tmp_path / "store")
    service = rehearsal.make_dry_run_service()

    def run(service, policy):
        dirs = tmp_path / "report", tmp_path / "checkpoint"
        logged_service = log.watching(service, "batch_num")
        options = RunOptions()
        return run_profiles(
            sites_df, logged_service, store, *dirs, options, policy, resume=True
        )

    with pytest.raises(Py4JJavaError):
        run(make_crashing_service(service, batch_num=30), SERIAL_POLICY)
    completed_batches = {batch for [batch] in log.calls()} - {30}
    assert completed_batches and store.read().count() == 10 * len(completed_batches)

    assert run(service, NO_DELAY_POLICY).results.count() == store.read().count() == 400
    assert log.repeated() == [[30]]


def test_write_run_reports_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        summaries_df = queries.write_run_reports(spark, awkward_dir, tmp_path)
    assert_same_rows(summaries_df, run_reference_sql("write_run_reports", awkward_dir))


@pytest.mark.parametrize("failing", [2, 129])
def test_fail_fast_sends_no_batches_after_failure(spark, tmp_path, failing):
    dry_run = rehearsal.make_dry_run_service().call

    def call(request, attempt):
        return (
            Reply(503, None)
            if request["batch_num"] == failing
            else dry_run(request, attempt)
        )

    sites_df = make_df(spark, "site_inventory", make_sites_with_coordinates(1000))
    log = CallLog(tmp_path / "calls")
    service = log.watching(Service(call), "batch_num")
    store = ProfileStore(spark, tmp_path / "s")
    retry_policy = CallPolicy(delay_seconds=0.3)
    [sheet] = strict.run_fail_fast(
        sites_df, service, store, retry_policy, batch_size=1
    ).collect()
    assert (sheet.failed_batch, store.read().count()) == (failing, failing - 1)
    assert sorted(batch for [batch] in log.calls()) == [
        *range(1, failing),
        *[failing] * 4,
    ]


def test_run_upserts_only_successes_and_preserves_links(spark, tmp_path):
    site = {"lat": 1.0, "lon": 2.0, "image_urls": "a, b"}
    inventory = [
        {
            "row_id": 1,
            "sheet_id": 1,
            "billboard_id": "old",
            **site,
            "location": "first",
        },
        {"row_id": 2, "sheet_id": 1, "billboard_id": "old", **site, "location": "Île"},
        {"row_id": 3, "sheet_id": 1, "billboard_id": "lost", **site, "lat": None},
        *(
            {"row_id": n, "sheet_id": 2, "billboard_id": f"b{n}", "lat": 5.0}
            for n in range(4, 8)
        ),
    ]
    stored = [
        {
            "billboard_id": "old",
            "profile": "{}",
            "market_id": "m",
            "organization_id": "o",
        }
    ]
    store = ProfileStore(spark, tmp_path / "store")
    store.seed(make_df(spark, "profile_store", stored))
    sites_df = make_df(spark, "site_inventory", inventory)
    run_profiles(
        sites_df,
        rehearsal.make_flaky_service(batches.plan_batches(sites_df)),
        store,
        tmp_path / "report",
        tmp_path / "checkpoint",
        RunOptions(skip_existing=False, input_name="june.csv"),
        NO_DELAY_POLICY,
    )
    assert values(store.read(), "billboard_id", "profile", *LINK_COLUMNS) == {
        "old": ('{"title":"Île"}', "m", "o", None)
    }

    def read_report(part):
        files = Path(Published(spark, tmp_path / "report").current()).glob(
            f"{part}/*.json"
        )
        lines = (
            line
            for path in files
            for line in path.read_text(encoding="utf-8").splitlines()
        )
        return sorted(
            map(json.loads, lines), key=lambda row: (row["sheet_id"], row.get("pos"))
        )

    records = read_report("results")
    runs = read_report("runs")
    assert records[1]["profile"] == {"title": "Île"}
    assert records[3]["reason"] == "HTTP status 503"
    assert (
        records[3]["input"].keys() == set(SITE_COLUMNS)
        and records[3]["input"]["lat"] == 5
    )
    assert [run["summary"]["success_rate"] for run in runs] == [66.67, 0]
    fields = (
        "input_file",
        "batch_size",
        "skip_existing_enabled",
        "resumed_from_checkpoint",
    )
    assert [runs[0]["pipeline_run"][name] for name in fields] == [
        "june.csv",
        10,
        False,
        False,
    ]


def test_rejects_input_with_missing_columns(spark):
    with pytest.raises(ValueError, match="missing columns lon, locality"):
        batches.select_profile_input(
            make_df(spark, "site_inventory", []).drop("locality", "lon")
        )


def test_out_of_order_results_are_matched_to_input_rows(spark):
    titles = [("b", "B"), ("a", "first a"), (None, "nameless"), ("a", "second a")]
    items = [
        {"billboard_id": i, "status": "success", "profile": {"title": t}}
        for i, t in titles
    ]
    body = json.dumps({"results": [*items, "not an answer"]})
    ids = ["a", "silent", None, "a", "b"]
    rows = [
        {"row_id": n, "sheet_id": 1, "billboard_id": site_id}
        for n, site_id in enumerate(ids)
    ]
    requests_df = batches.to_requests(
        batches.plan_batches(make_df(spark, "site_inventory", rows))
    )
    replies_df = services.send_batches(
        requests_df, Service(lambda *_: Reply(200, body)), NO_DELAY_POLICY
    )
    assert values(results.outcomes_per_row(replies_df), "row_id", "title", "error") == {
        0: ("first a", None),
        1: (None, "unanswered"),
        2: ("nameless", None),
        3: ("second a", None),
        4: ("B", None),
    }


def test_fail_fast_stores_only_batches_before_failure(spark, tmp_path):
    def make_site(row_id):
        has_image = not 25 <= row_id < 29
        ids = {
            "row_id": row_id,
            "sheet_id": 1 + row_id // 2000,
            "billboard_id": str(row_id),
        }
        return {**ids, "lat": 1.0, "lon": 2.0, "image_urls": "x" if has_image else None}

    input_dir = append_to_tables(
        tmp_path / "in", site_inventory=map(make_site, range(2002)), profile_store=[]
    )
    sheets_df = queries.build_profiles_fail_fast(spark, input_dir, tmp_path / "out")
    assert values(sheets_df, *sheets_df.columns) == {
        1: (80, 1, 2, 25, 25, 25, "Failed"),
        2: (1, 1, None, 2, 2, 2, "Completed"),
    }
    stored = values(
        ProfileStore(spark, tmp_path / "out/store").read(), "billboard_id", "profile"
    )
    assert sorted(map(int, stored)) == [*range(25), 2000, 2001]


def test_unusable_replies_are_reported_as_failed_calls(spark, awkward_dir, tmp_path):
    queries.flatten_profile_replies(spark, awkward_dir, tmp_path)
    unusable_count = sum(
        not row["usable"] for row in run_reference_sql("judged_replies", awkward_dir)
    )
    assert (
        Published(spark, tmp_path).read().filter("failure IS NOT NULL").count()
        == unusable_count
    )


@pytest.mark.parametrize("job", [queries.upsert_profiles, sync_profile_links])
def test_store_updates_are_idempotent(spark, awkward_dir, tmp_path, job):
    def run_and_read_store(data_dir, out_dir):
        job(spark, data_dir, out_dir)
        return ProfileStore(spark, out_dir / "store").read()

    first_run_rows = collect_rows(run_and_read_store(awkward_dir, tmp_path / "once"))
    other_tables = {
        name: read_sample_rows(awkward_dir, name)
        for name in ("profile_replies", "listings")
    }
    rerun_dir = append_to_tables(
        tmp_path / "in", profile_store=first_run_rows, **other_tables
    )
    assert_same_rows(run_and_read_store(rerun_dir, tmp_path / "twice"), first_run_rows)


def test_sync_reports_counts_and_unmatched_listings(spark, awkward_dir, tmp_path):
    sync_profile_links(spark, awkward_dir, tmp_path)
    report = Published(spark, tmp_path / "sync_report")
    assert_same_rows(
        report.read("summary"), run_reference_sql("sync_summary", awkward_dir)
    )
    assert_same_rows(
        report.read("unmatched"), run_reference_sql("unmatched_listings", awkward_dir)
    )


def test_profile_is_outdated_when_source_fields_change(spark, tmp_path):
    history = {
        "moved": [(0, {"lat": 1.0}), (9, {"lat": 2.0, "quantity": 2})],
        "repriced": [(0, {}), (9, {"base_rate_per_month": 5.0})],
        "moved before": [(0, {"lat": 1.0}), (5, {"lat": 2.0})],
        "only later": [(9, {})],
        "blank": [(0, {})],
    }
    rows = [
        {
            "billboard_id": site_id,
            "sheet_id": minute,
            "received_at": minutes_after_start(minute),
            **fields,
        }
        for site_id, versions in history.items()
        for minute, fields in versions
    ]
    stored = [
        {"billboard_id": n, "profile": "{}", "computed_at": minutes_after_start(5)}
        for n in history
    ]
    stored[-1]["profile"] = None
    inventory = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    input_dir = append_to_tables(
        tmp_path, site_inventory=inventory, profile_store=stored
    )
    outdated_df = queries.find_outdated_profiles(spark, input_dir, tmp_path / "out")
    assert values(outdated_df, "billboard_id", "reason", "changed_fields") == {
        "moved": ("site_changed", ["lat", "quantity"]),
        "blank": ("empty", []),
    }
    unverified_df = Published(spark, tmp_path / "out").read()
    assert values(unverified_df, "billboard_id", "reason") == {
        "only later": "unverified"
    }


def test_only_complete_sheet_files_are_profiled(spark):
    input_dir = sample_dir("sf0.01")
    sheets = {
        file["file_id"]: model.read(file)
        for file in read_sample_rows(input_dir, "vendor_files")
    }
    expected = {
        file_id: len(sheet.records)
        for file_id, sheet in sheets.items()
        if sheet and sheet.records and set(SITE_COLUMNS) <= set(sheet.headers)
    }
    summaries_df = queries.sheet_files_to_profiles(spark, input_dir)
    assert expected and values(summaries_df, "file_id", "total_records") == expected
    count_mismatch = "total_success + total_errors + total_skipped <> total_records"
    assert summaries_df.filter(count_mismatch).isEmpty()


def test_generated_profiles_reflect_size_lighting_and_nearby_places(spark):
    places = [
        {
            "place_id": 1,
            "name": "Central",
            "kind": "station",
            "lat": 10.0009,
            "lon": 20.0,
        },
        {"place_id": 2, "name": "Halt", "kind": "station", "lat": 10.002, "lon": 20.0},
        {"place_id": 3, "name": "Zoo", "kind": "zoo", "lat": 9.9973, "lon": 20.0},
        {"place_id": 4, "name": "Far", "kind": "market", "lat": 10.01, "lon": 20.0},
    ]
    site = {
        "lat": 10.0,
        "lon": 20.0,
        "width_ft": 40.0,
        "height_ft": 20.0,
        "quantity": 2,
    }
    site |= {"format_type": "Hoarding", "lighting_type": "Backlit"}
    site |= {"location": "MG Rd", "city": "Pune"}
    variants = [{}, {"lat": 11.0}, {"width_ft": 4.0}, {"lighting_type": ""}]
    inventory = [
        {"row_id": row_id, **site, **variant} for row_id, variant in enumerate(variants)
    ]
    sites_df = make_df(spark, "site_inventory", [*inventory, {"row_id": 9}])
    profiles_df = build_site_profiles(sites_df, make_df(spark, "places", places))
    best, remote, small, unlit, unknown = collect_rows(profiles_df.orderBy("row_id"))

    assert best["title"] == "Backlit hoarding near Central in Pune"
    assert json.loads(best["profile"])["title"] == best["title"]
    assert best["description"] == (
        "Backlit hoarding at MG Rd. It measures 40.0 x 20.0 ft. It has 2 faces. "
        "Central is 100 m away."
    )
    assert [(place["name"], place["distance_m"]) for place in best["nearby"]] == [
        ("Central", 100),
        ("Zoo", 300),
    ]
    assert (remote["nearby"], remote["traffic_score"], unknown["traffic_score"]) == (
        [],
        0,
        None,
    )
    for profile in (remote, small, unlit):
        assert 0 <= profile["visibility_score"] < best["visibility_score"]
    assert (unknown["title"], unknown["description"]) == (
        "Non-lit site",
        "Non-lit site.",
    )


def test_all_places_within_radius_contribute_to_traffic_score(spark):
    market_counts = {1: 1, 2: 2, 3: 50}
    places = [
        {"place_id": 100 * lat + i, "kind": "market", "lat": lat, "lon": 5 + i * 1e-6}
        for lat, count in market_counts.items()
        for i in range(count)
    ]
    sites_df = make_df(
        spark,
        "site_inventory",
        ({"row_id": n, "lat": n, "lon": 5} for n in market_counts),
    )
    profiles_df = build_site_profiles(sites_df, make_df(spark, "places", places))
    # Place weights total 0.8, 1.6 and nearly 40; a total of 2 gives half the maximum score.
    assert values(profiles_df, "row_id", "traffic_score") == {1: 29, 2: 44, 3: 95}

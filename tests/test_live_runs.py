"""Tests for the observable state of an in-progress profile run. All responses are mocked."""

import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from signyard.cli import main
from signyard.operators.calls import Reply, Service
from signyard.plans.profiles import queries, replies
from signyard.plans.profiles.log import RunLog
from signyard.plans.profiles.rehearsal import make_dry_run_service
from signyard.plans.profiles.run import ProfileRun, RunOptions, run_profiles
from signyard.plans.profiles.store import ProfileStore, stored_title
from signyard.sources.published import Published
from signyard.sources.tables import SCHEMAS
from tests.support import (
    SERIAL_POLICY,
    append_to_tables,
    make_crashing_service,
    make_df,
    inspect_during_request,
    make_sites_with_coordinates,
    collect_rows,
    read_sample_rows,
    values,
)


def read_log_lines(spark, log_dir):
    lines_df = RunLog.latest(spark, log_dir).lines()
    assert lines_df.dtypes == make_df(spark, SCHEMAS["log_lines"], []).dtypes
    rows = collect_rows(lines_df.orderBy("run_id", "line_no"))
    assert [row["ts"] for row in rows] == sorted(row["ts"] for row in rows)
    return [row["line"] for row in rows]


def test_batch_is_stored_and_logged_before_next_is_sent(spark, tmp_path):
    sites = make_sites_with_coordinates(25)
    out_dir = tmp_path / "out"
    input_dir = append_to_tables(
        tmp_path / "in", site_inventory=sites, profile_store=[{"billboard_id": "0"}]
    )
    error_results = [
        {"error": message}
        for message in ("PROGRESS >>> Batch 9/9\nprocessed: 9", None, *"cd")
    ]
    dry_run_call = make_dry_run_service().call

    def mock_call(request, attempt):
        if request["batch_num"] == 2:
            raise TimeoutError("slow")
        if request["batch_num"] == 3:
            return Reply(
                200 if attempt > 1 else 503, json.dumps({"results": error_results})
            )
        return dry_run_call(request, attempt)

    def capture_state():
        return ProfileStore(spark, out_dir / "store").read().count(), read_log_lines(
            spark, out_dir / "log"
        )

    def run_job(service):
        store = queries.get_or_create_store(spark, input_dir, out_dir)
        inventory_df = make_df(spark, "site_inventory", sites)
        run_dirs = (out_dir / "report", out_dir / "state")
        run_profiles(
            inventory_df,
            service,
            store,
            *run_dirs,
            policy=SERIAL_POLICY,
            log_dir=out_dir / "log",
        )

    (stored_count, partial_log), _ = inspect_during_request(
        tmp_path, Service(mock_call), run_job, capture_state, batch_num=2
    )
    expected = [
        "PROGRESS >>> Batch 1/3 | processed: 0 | remaining: 24 | status: processing",
        "BATCH >>> Batch 1 complete | success: 10 | errors: 0",
        "PROGRESS >>> Batch 1/3 | processed: 10 | remaining: 14 | status: completed",
        "PROGRESS >>> Batch 2/3 | processed: 10 | remaining: 14 | status: processing",
        *(
            f"ERROR >>> Call {attempt} for batch 2: TimeoutError: slow"
            for attempt in (1, 2, 3, 4)
        ),
        "PROGRESS >>> Batch 3/3 | processed: 20 | remaining: 4 | status: processing",
        "ERROR >>> Call 1 for batch 3: no usable reply, HTTP status 503",
        "BATCH >>> Batch 3 complete | success: 0 | errors: 4",
        "ERROR >>> PROGRESS > >> Batch 9/9 processed: 9",
        "ERROR >>> Unknown error",
        "ERROR >>> c",
        "PROGRESS >>> Batch 3/3 | processed: 24 | remaining: 0 | status: completed",
        f"PIPELINE_COMPLETE >>> output_file: {Published(spark, out_dir / 'report').current()}",
    ]
    assert (stored_count, partial_log[1:]) == (11, expected[:4]) and partial_log[
        0
    ].startswith("FLOW_RUN_ID >>> ")
    assert read_log_lines(spark, out_dir / "log")[1:] == expected
    assert main(["progress", str(out_dir)]) == 0


def test_restarted_run_counts_each_batch_once_in_log(spark, tmp_path):
    input_dir = append_to_tables(
        tmp_path / "in",
        site_inventory=make_sites_with_coordinates(30),
        profile_store=[],
    )
    service = make_dry_run_service()
    crashing_service = make_crashing_service(make_dry_run_service(), batch_num=2)
    with pytest.raises(Py4JJavaError):
        queries.monitor_profile_runs(
            spark, input_dir, tmp_path, service=crashing_service
        )
    assert not any(
        "PIPELINE_COMPLETE" in line for line in read_log_lines(spark, tmp_path / "log")
    )
    history = collect_rows(
        queries.monitor_profile_runs(spark, input_dir, tmp_path, service=service)
    )
    latest = max(history, key=lambda row: row["seq"])
    assert (len(history), latest["seq"], latest["successes"], latest["percent"]) == (
        10,
        10,
        30,
        100,
    )


def test_spark_job_count_does_not_grow_with_input_size(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def count_spark_jobs(num_rows):
        out_dir = tmp_path / str(num_rows)
        job_group = uuid.uuid4().hex
        input_dir = append_to_tables(
            out_dir / "in",
            site_inventory=make_sites_with_coordinates(num_rows),
            profile_store=[],
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        queries.build_profiles(
            spark, input_dir, out_dir, service=make_dry_run_service()
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_spark_jobs(30) == count_spark_jobs(16_000)


def test_stop_and_resume_preserves_result_precedence_per_site(spark, tmp_path):
    overrides = [
        (1, "other", "a"),
        (1, "shared", "earlier"),
        (2, "shared", "later"),
        (2, "more", "b"),
    ]
    rows = [
        site | dict(zip(("sheet_id", "billboard_id", "location"), override))
        for site, override in zip(make_sites_with_coordinates(4), overrides)
    ]
    store = ProfileStore(spark, tmp_path / "store")
    options = RunOptions(batch_size=1, phases=2)
    run = ProfileRun.start(
        make_df(spark, "site_inventory", rows), store.read(), tmp_path, options
    )
    run.send(make_dry_run_service(), store, SERIAL_POLICY, stop_after_phase=1)
    manual_update_df = make_df(
        spark, store.profiles.schema, [{"billboard_id": "other", "profile": "{}"}]
    )
    store.profiles.upsert(manual_update_df)

    def read_titles():
        return values(
            store.read().select("billboard_id", stored_title()), "billboard_id", "title"
        )

    assert read_titles() == {"other": None, "shared": "later"}
    ProfileRun.resume(spark, tmp_path).send(
        make_dry_run_service(), store, SERIAL_POLICY
    )
    assert read_titles() == {"other": "a", "shared": "later", "more": "b"}


def test_python_response_parsing_matches_spark_parsing(spark, data_dir):
    edge_cases = [
        '{"results": [1, null, [], "x", {"billboard_id": 7, "status": "success", "profile": "p"}]}',
        ' {"a": {"results": 1}, "results" : [ {"status":"success" ,"profile": [1e400, "],"]} ] } ',
    ]
    bodies = [
        *edge_cases,
        *(row["body"] for row in read_sample_rows(data_dir, "profile_replies")),
    ]
    responses = (Reply(200, body) for body in bodies)
    valid_responses = dict(
        enumerate(
            response for response in responses if not replies.is_unusable(response)
        )
    )
    rows = (
        {"sheet_id": sheet_id, **response._asdict()}
        for sheet_id, response in valid_responses.items()
    )
    parsed_df = replies.with_answers(make_df(spark, "profile_replies", rows))

    def normalize_result(billboard_id, is_success, error, profile):
        return billboard_id, is_success, error, profile and json.loads(profile)

    for sheet_id, results in values(parsed_df, "sheet_id", "answers").items():
        field_values = (
            (result or dict.fromkeys(range(4))).values() for result in results
        )
        expected = [
            normalize_result(billboard_id, status == "success", *rest)
            for billboard_id, status, *rest in field_values
        ]
        assert [
            normalize_result(*result)
            for result in replies.answers_in(valid_responses[sheet_id])
        ] == expected

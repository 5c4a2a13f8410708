"""Profile jobs over the ``site_inventory``, ``profile_store`` and ``profile_replies`` tables.

If no service is provided, the jobs replay recorded replies or use the dry-run service, with no
retry delay. They modify a copy of the store in ``out_dir``, never the input table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from signyard.functions.times import audit_timestamp
from signyard.operators.calls import CallPolicy, Service
from signyard.plans.intake import sheets
from signyard.plans.intake.mapping import file_problems
from signyard.plans.profiles import (
    batches,
    generation,
    replies,
    results,
    services,
    store,
    strict,
)
from signyard.plans.profiles.freshness import detect_outdated_profiles
from signyard.plans.profiles.log import RunLog
from signyard.plans.profiles.rehearsal import (
    make_dry_run_service,
    make_replay_service,
    make_flaky_service,
)
from signyard.plans.profiles.reports import Report
from signyard.plans.profiles.run import ProfileRun, RunOptions, run_profiles
from signyard.plans.runs.progress import build_progress_history
from signyard.session import get_parallelism
from signyard.sources.published import Published
from signyard.sources.tables import (
    read_with_inferred_schema,
    read_table,
    get_table_path,
)
from signyard.sources.vendor_files import open_files
from signyard.sources.workspace import materialize, new_folder_path

# Fixed audit timestamp that keeps runs over recorded data reproducible.
AS_OF = datetime(2025, 8, 1, tzinfo=UTC)


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.select_profile_input(read_table(spark, data_dir, "site_inventory"))


def _plan(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, "profile_store")
    return batches.plan_batches(_read_inventory(spark, data_dir), stored)


def _read_recorded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.parse_recorded_calls(read_table(spark, data_dir, "profile_replies"))


def _load_recorded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    planned_batches = batches.collect_batch_members(_plan(spark, data_dir))
    return services.join_recorded_calls(
        planned_batches, _read_recorded_calls(spark, data_dir)
    )


def _load_replay_service(spark: SparkSession, data_dir: str) -> Service:
    return make_replay_service(read_table(spark, data_dir, "profile_replies"))


def get_call_policy(spark: SparkSession, service: Service | None) -> CallPolicy:
    """Return the default policy for a real service, or an unthrottled, no-delay one for a stub."""
    if service is not None:
        return services.PROFILE_POLICY
    return CallPolicy(delay_seconds=0, concurrency=get_parallelism(spark))


def get_or_create_store(
    spark: SparkSession, data_dir: str, out_dir: str
) -> store.ProfileStore:
    """Return the store in ``out_dir``, seeding it from the input table on first use."""
    profile_store = store.ProfileStore(spark, f"{out_dir}/store")
    profile_store.seed(read_table(spark, data_dir, "profile_store"))
    return profile_store


def _run_profile_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    skip_existing: bool,
    service: Service | None,
) -> Report:
    out_dir = out_dir or new_folder_path(spark, "profiles")
    return run_profiles(
        read_with_inferred_schema(spark, data_dir, "site_inventory"),
        service or _load_replay_service(spark, data_dir),
        get_or_create_store(spark, data_dir, out_dir),
        f"{out_dir}/report",
        f"{out_dir}/checkpoint",
        RunOptions(
            skip_existing, input_name=get_table_path(data_dir, "site_inventory")
        ),
        get_call_policy(spark, service),
        resume=True,
        skip=read_table(spark, data_dir, "profile_store"),
        log_dir=f"{out_dir}/log",
    )


def build_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_existing: bool = True,
    service: Service | None = None,
) -> DataFrame:
    """Send every sheet to the profile service, store the successes and report every result.

    A result's ``origin`` is 'skipped' for an already stored id, 'service' for a service result, and
    'failed' if its batch never got a usable reply. ``out_dir`` contains the ``store``, the JSON
    ``report``, the ``log`` and a ``checkpoint`` for resuming an interrupted run. Different input is
    rejected while a checkpoint exists. Skips are based on the input table, so a rerun produces the
    same report.
    """
    report = _run_profile_job(spark, data_dir, out_dir, skip_existing, service)
    return report.results.drop("profile", "reason", "input")


def write_run_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_existing: bool = True,
    service: Service | None = None,
) -> DataFrame:
    """Run the profile job and return each sheet's summary as read back from the JSON report.

    The success rate is computed over the rows sent, so skipped sites do not lower it.
    """
    return _run_profile_job(spark, data_dir, out_dir, skip_existing, service).overview()


def monitor_profile_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_existing: bool = True,
    service: Service | None = None,
) -> DataFrame:
    """Run the profile job and return each sheet's progress history, parsed from the run log.

    Returns one row per event (batch started, results received, results stored or report written)
    with the counters at that point. While the job runs, monitoring jobs can read the lines logged
    so far by calling ``RunLog.latest`` on the ``log`` in ``out_dir``.
    """
    out_dir = out_dir or new_folder_path(spark, "profiles")
    _run_profile_job(spark, data_dir, out_dir, skip_existing, service)
    lines = materialize(RunLog.latest(spark, f"{out_dir}/log").lines())
    return (
        build_progress_history(lines)
        .drop("line_no")
        .withColumnRenamed("run_id", "sheet_id")
    )


def sheet_files_to_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_existing: bool = True,
    service: Service | None = None,
) -> DataFrame:
    """Run the profile job on uploaded sheets with all required columns; report rejected files.

    Returns a summary for each file, as ``write_run_reports`` does for each sheet.
    """
    out_dir = out_dir or new_folder_path(spark, "profiles")
    files = read_table(spark, data_dir, "vendor_files").drop("mapping_spec")
    parsed_files = materialize(sheets.as_profile_sheets(open_files(files)))
    Published(spark, f"{out_dir}/refused_files").replace(file_problems(parsed_files))
    report = run_profiles(
        materialize(sheets.as_inventory(sheets.profile_sites(parsed_files))),
        service or make_dry_run_service(),
        get_or_create_store(spark, data_dir, out_dir),
        f"{out_dir}/report",
        f"{out_dir}/checkpoint",
        RunOptions(skip_existing, input_name=get_table_path(data_dir, "vendor_files")),
        get_call_policy(spark, service),
        resume=True,
        skip=read_table(spark, data_dir, "profile_store"),
        log_dir=f"{out_dir}/log",
    )
    return report.overview().withColumnRenamed("sheet_id", "file_id")


def resume_profile_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Stop the profile job halfway, resume it from its checkpoint and return per-batch metrics.

    Exercises the recovery path. ``phase`` indicates whether a batch was processed before or after
    the restart, and ``calls`` shows that no batch was resent.
    """
    out_dir = out_dir or new_folder_path(spark, "profiles")
    policy = get_call_policy(spark, service)
    options = RunOptions(
        phases=2, input_name=get_table_path(data_dir, "site_inventory")
    )
    service = service or _load_replay_service(spark, data_dir)

    profile_store = get_or_create_store(spark, data_dir, out_dir)
    checkpoint = f"{out_dir}/checkpoint"
    inventory = read_with_inferred_schema(spark, data_dir, "site_inventory")
    stored = read_table(spark, data_dir, "profile_store")
    initial_run = ProfileRun.resume_or_start(
        inventory, stored, checkpoint, options, f"{out_dir}/log"
    )
    initial_run.send(service, profile_store, policy, stop_after_phase=1)

    resumed_run = ProfileRun.resume(spark, checkpoint)
    resumed_run.send(service, store.ProfileStore(spark, f"{out_dir}/store"), policy)
    return resumed_run.finish(f"{out_dir}/report").batches.selectExpr(
        *batches.BATCH,
        "if(after_restart, 2, 1) AS phase",
        "calls",
        "successes + errors AS results",
        "successes",
        "errors",
    )


def build_profiles_fail_fast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Run the fail-fast profile job, which aborts a sheet once a batch exhausts its retries.

    Use this to refresh stored profiles without continuing to call a failing service. Returns each
    sheet's progress and what it added to the store.
    """
    plan = batches.plan_batches(
        _read_inventory(spark, data_dir), batch_size=strict.FAIL_FAST_BATCH_SIZE
    )
    return strict.run_fail_fast(
        read_with_inferred_schema(spark, data_dir, "site_inventory"),
        service or make_flaky_service(plan),
        get_or_create_store(
            spark, data_dir, out_dir or new_folder_path(spark, "profiles")
        ),
        get_call_policy(spark, service),
    )


def enrich_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Call the service for every batch, save the replies and return each row's outcome.

    No rows are skipped and the store is not modified. Replies are published to ``out_dir``, so
    re-evaluating the result does not call the service again.
    """
    plan = batches.plan_batches(_read_inventory(spark, data_dir))
    requests = batches.to_requests(plan)
    policy = get_call_policy(spark, service)
    output = Published(spark, out_dir or new_folder_path(spark, "replies"))
    with output.saved_replies() as replies_dir:
        service = service or make_flaky_service(plan)
        batch_replies = output.replace(
            services.send_batches(requests, service, policy, replies_dir)
        )
    return results.outcomes_per_row(batch_replies).drop(
        "pos", "billboard_id", "profile"
    )


def existing_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site ids in each sheet that already have a stored profile.

    These are the sites that a run will skip.
    """
    stored = read_table(spark, data_dir, "profile_store")
    return results.get_skipped_ids(
        batches.mark_stored(_read_inventory(spark, data_dir), stored)
    )


def plan_profile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip sites that have a stored profile and split the rest of each sheet into batches of ten.

    Returns every row with its batch number and position, both null for skipped rows.
    """
    return _plan(spark, data_dir).select(
        "row_id", "sheet_id", "skipped", "batch_num", "pos"
    )


def build_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request for every batch.

    This is exactly what a run would send, so it can be inspected or passed to another client.
    """
    return batches.to_requests(_plan(spark, data_dir)).drop("row_ids")


def flatten_profile_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode usable replies into one row per site result; report the others as failed calls.

    Profiles remain JSON strings because the service owns their schema. Only the title is extracted.
    """
    calls = materialize(_read_recorded_calls(spark, data_dir))
    report = Published(spark, out_dir or new_folder_path(spark, "failed-calls"))
    report.replace(replies.failed_calls(calls))
    return replies.explode_answers(calls, *replies.CALL_KEY)


def upsert_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Atomically upsert the recorded successful results into the store, keyed by site id.

    Keeps each site's latest successful result and preserves its links. Returns every existing or
    upserted profile with the ``action`` applied to it.
    """
    site_results = replies.explode_answers(
        _read_recorded_calls(spark, data_dir), *replies.CALL_KEY, "received_at"
    )
    profiles = store.get_latest_successful_profiles(
        site_results, store.ARRIVAL_ORDER, audit_timestamp(as_of)
    )
    profile_store = get_or_create_store(
        spark, data_dir, out_dir or new_folder_path(spark, "profiles")
    )
    stored = read_table(spark, data_dir, "profile_store")
    merged = store.merged_store(stored, profile_store.profiles.upsert(profiles))
    content_columns = ("profile", store.stored_title(), "computed_at")
    return merged.select(
        "billboard_id", "action", *content_columns, *store.LINK_COLUMNS
    )


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recorded batch's successes, errors and first three error messages.

    All rows of a batch that never got a usable reply count as errors.
    """
    return results.outcomes_per_batch(_load_recorded_batches(spark, data_dir))


def build_retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a retry queue of the inventory rows that were sent but received no profile.

    ``reason`` distinguishes a failed batch from a site that the service omitted or rejected.
    """
    retry_rows = results.get_rows_to_retry(_load_recorded_batches(spark, data_dir))
    queue = _read_inventory(spark, data_dir).join(retry_rows, ["row_id", "sheet_id"])
    published_queue = Published(
        spark, out_dir or new_folder_path(spark, "retry-queue")
    ).replace(queue)
    return published_queue.select(
        "row_id", *batches.BATCH, "billboard_id", "reason", "error"
    )


def find_outdated_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored profiles that are empty or predate a change to their site.

    Runs skip stored sites, so these remain stale until resent with skipping disabled. Profiles
    that predate every inventory row for their site cannot be verified. They are published to
    ``out_dir`` instead of being returned.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    flagged = materialize(
        detect_outdated_profiles(
            inventory, read_table(spark, data_dir, "profile_store")
        )
    )
    unverified_output = Published(
        spark, out_dir or new_folder_path(spark, "unverified-profiles")
    )
    unverified_output.replace(flagged.filter("reason = 'unverified'"))
    return flagged.filter("reason <> 'unverified'")


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the profile service's daily failures by type and how often retries succeeded.

    Each call is classified as usable, a timeout, an HTTP error or a bad body, grouped by UTC day.
    """
    return replies.compute_daily_reliability(_read_recorded_calls(spark, data_dir))


def generate_site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's text, nearby places, traffic and visibility scores without a service.

    Returns one row per inventory row. Scores are indexes from 0 to 100 for comparing sites, not
    audience measurements.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    return generation.build_site_profiles(
        inventory, read_table(spark, data_dir, "places")
    )

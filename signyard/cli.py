"""Run the four pipeline stages on folders of files, or any named job on the input tables.

If a stage has to skip any input, it processes the rest and exits with code 1.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from signyard.jobs import discover_jobs
from signyard.operators.calls import CallPolicy
from signyard.plans.addresses.cache import GEOCODER_POLICY, AddressCache
from signyard.plans.addresses.replies import Addresses
from signyard.plans.cleaning.files import clean_files_and_publish, open_cleaned_files
from signyard.plans.cleaning.rules import CleaningRules
from signyard.plans.intake import fields, mapping, sheets, uploads
from signyard.plans.links.sync import LISTING_LINK_COLUMNS, sync_links
from signyard.plans.listings.builder import Seller, publish_listings, to_listings
from signyard.plans.listings.categories import build_category_map, update_category_map
from signyard.plans.profiles.log import RunLog
from signyard.plans.profiles.rehearsal import make_dry_run_service
from signyard.plans.profiles.run import RunOptions, run_profiles
from signyard.plans.profiles.services import PROFILE_POLICY
from signyard.plans.profiles.store import ProfileStore
from signyard.plans.runs.progress import get_current_progress
from signyard.session import create_local_session, get_or_create_session
from signyard.sources.landing import open_landing
from signyard.sources.published import Published
from signyard.sources.vendor_files import filter_files_by_name, get_unreadable_files
from signyard.sources.web import create_geocoder_client, create_profile_client
from signyard.sources.workspace import materialize, scratch_scope

TOKEN_ENV_VAR = "SIGNYARD_SERVICE_TOKEN"


def _describe_jobs(job_name: str | None) -> None:
    for name, job in sorted(discover_jobs().items()):
        if job_name is None:
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        elif name == job_name:
            print(inspect.getdoc(job))


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.out:
        result_df = Published(spark, f"{options.out}/result").replace(result_df)
    result_df.show()
    return 0


def _draft(spark: SparkSession, options: argparse.Namespace) -> int:
    landing_df = open_landing(spark, options.files, with_records=False)
    unmapped_df = materialize(landing_df.filter("mapping_spec IS NULL"))
    standard_fields = fields.load_fields(spark.read.parquet(options.fields))
    drafts_df = fields.draft_specs(
        unmapped_df.filter("unreadable IS NULL"), standard_fields
    )
    with Published(spark, options.out).replacement() as output_dir:
        fields.write_drafts(drafts_df, output_dir)
    incomplete_df = drafts_df.filter("NOT passed").select(
        "original_filename", "missing"
    )
    return _report_problems(get_unreadable_files(unmapped_df), incomplete_df)


def _run_accept(spark: SparkSession, options: argparse.Namespace) -> int:
    standard_fields = fields.load_fields(spark.read.parquet(options.fields))
    result = uploads.ingest_landing_folder(
        spark, options.files, standard_fields, options.out
    )
    result.audit.select("original_filename", "stored_filename").show(truncate=False)
    return _report_problems(result.refused)


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> int:
    accepted_df = uploads.read_stored_files(spark, options.files)
    if accepted_df is None:
        chunks_df = open_landing(spark, options.files, options.only)
    else:
        chunks_df = uploads.open_stored_files(
            filter_files_by_name(accepted_df, options.only), options.files
        )
    rules = CleaningRules(
        longitude_first=not options.latitude_first,
        read_crossed_sizes=options.crossed_sizes,
    )
    result = clean_files_and_publish(
        chunks_df, _build_address_resolver(spark, options), options.out, rules
    )
    result.metrics.drop("file_id", "vendor_id", "uploaded_at").show(truncate=False)
    return _report_problems(
        result.metrics.select("original_filename", "problem").dropna()
    )


def _run_list(spark: SparkSession, options: argparse.Namespace) -> int:
    sheets_df = materialize(
        sheets.as_exportable_sheets(_read_sheet_files(spark, options.files))
    )
    sites_df = sheets.as_inventory(sheets.parse_listing_sites(sheets_df))
    listings_df = to_listings(
        sites_df,
        _build_address_resolver(spark, options),
        _read_category_entries(spark, options.categories),
        Seller(options.organization_id, options.owner_id),
    )
    export = publish_listings(listings_df, options.out)
    export.listings.groupBy("exported").count().show()
    return _report_problems(mapping.file_problems(sheets_df), export.missing_categories)


def _run_categories(spark: SparkSession, options: argparse.Namespace) -> int:
    table = Published(spark, options.out)
    updates_df = _read_category_entries(spark, options.entries)
    merged_df = (
        update_category_map(table.read(), updates_df)
        if table.current()
        else build_category_map(updates_df)
    )
    table.replace(merged_df).show(truncate=False)
    return 0


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> int:
    token = os.environ.get(TOKEN_ENV_VAR)
    headers = {"Authorization": f"Bearer {token}"} if token else {}
    sheets_df = materialize(
        sheets.as_profile_sheets(_read_sheet_files(spark, options.files))
    )
    batch_args = options.batch_size, not options.spread
    report = run_profiles(
        sheets.as_inventory(sheets.profile_sites(sheets_df)),
        (
            make_dry_run_service()
            if options.rehearse
            else create_profile_client(options.service, headers)
        ),
        ProfileStore(
            spark, f"{options.out}/rehearsal" if options.rehearse else options.store
        ),
        f"{options.out}/report",
        f"{options.out}/checkpoint",
        RunOptions(options.skip_existing, *batch_args, input_name=options.files),
        CallPolicy(delay_seconds=options.retry_delay, concurrency=options.concurrency),
        resume=options.resume,
        log_dir=f"{options.out}/log",
    )
    report.overview().show()
    return _report_problems(mapping.file_problems(sheets_df))


def _progress(spark: SparkSession, options: argparse.Namespace) -> int:
    get_current_progress(RunLog.latest(spark, f"{options.run}/log").lines()).orderBy(
        "percent"
    ).show()
    return 0


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> int:
    reader = spark.read.format(options.format)
    listings_df = reader.load(
        options.listings, **dict(pair.split("=", 1) for pair in options.option)
    )
    # Snapshot the source so the store and the report stay consistent if it changes during the sync.
    snapshot_df = materialize(
        listings_df.selectExpr(*(f"string({c})" for c in LISTING_LINK_COLUMNS))
    )
    sync_links(
        ProfileStore(spark, options.store), snapshot_df, options.out
    ).summary.show()
    return 0


def _read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean stage's published output at ``path``, falling back to raw landing files."""
    if Published(spark, path).current():
        return open_cleaned_files(spark, path)
    return open_landing(spark, path)


def _read_category_entries(spark: SparkSession, path: str) -> DataFrame:
    if not path.endswith(".json"):
        return spark.read.parquet(Published(spark, path).current() or path)
    category_ids = json.loads(Path(path).read_text(encoding="utf-8"))
    entries = [
        (entry_id, name, category_ids[name])
        for entry_id, name in enumerate(category_ids)
    ]
    return spark.createDataFrame(
        entries, "entry_id bigint, name string, category_id string"
    )


def _build_address_resolver(
    spark: SparkSession, options: argparse.Namespace
) -> Addresses:
    cache = AddressCache(spark, options.addresses or f"{options.out}/addresses")
    if options.geocoder is None:
        return cache.read()
    pause_seconds = GEOCODER_POLICY.concurrency / options.lookups_per_second
    policy = replace(GEOCODER_POLICY, pause_seconds=pause_seconds)
    return lambda sites_df: cache.refresh(
        sites_df, create_geocoder_client(options.geocoder), policy
    )


def _report_problems(*reports: DataFrame) -> int:
    non_empty_reports = [report for report in reports if not report.isEmpty()]
    for report in non_empty_reports:
        report.show(truncate=False)
    return 1 if non_empty_reports else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signyard", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use a session sized for this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs = subparsers.add_parser("jobs", help="list the named jobs, or describe one")
    jobs.add_argument("job", nargs="?", choices=discover_jobs(), metavar="JOB")

    run = subparsers.add_parser(
        "run", help="run a named job on a folder of input tables"
    )
    run.set_defaults(action=_run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument("--out", help="folder for the job's outputs and its result")

    def add_stage(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(action=action)
        command.add_argument("--out", required=True, help="folder to publish to")
        return command

    draft = add_stage(
        "draft", _draft, "draft a mapping spec for each vendor file that has none"
    )
    accept = add_stage(
        "accept", _run_accept, "store the new vendor files that map all required fields"
    )
    for command in (draft, accept):
        command.add_argument(
            "--fields", required=True, help="Parquet table of the standard fields"
        )

    clean = add_stage("clean", _run_clean, "clean vendor files by their mapping specs")
    clean.add_argument(
        "--only", metavar="NAME", help="clean just the file of this name"
    )
    clean.add_argument(
        "--latitude-first", action="store_true", help="in combined coordinates"
    )
    clean.add_argument(
        "--crossed-sizes", action="store_true", help="also read sizes like 20x10"
    )

    listing = add_stage(
        "list", _run_list, "turn inventory sheets into marketplace listings"
    )
    listing.add_argument(
        "--categories", required=True, help="saved map, Parquet entries or .json"
    )
    listing.add_argument("--organization-id", required=True)
    listing.add_argument("--owner-id", required=True)

    categories = add_stage(
        "categories", _run_categories, "save category ids into the map at --out"
    )
    categories.add_argument("entries", help="Parquet entries, or a .json map")

    profile = add_stage(
        "profile", _run_profile, "send inventory sheets to the profile service"
    )
    service = profile.add_mutually_exclusive_group(required=True)
    service.add_argument(
        "--service", metavar="URL", help=f"its token is in ${TOKEN_ENV_VAR}"
    )
    service.add_argument(
        "--rehearse", action="store_true", help="touch no service and no store"
    )
    profile.add_argument("--skip-existing", action="store_true")
    profile.add_argument("--resume", action="store_true", help="finish a stopped run")
    profile.add_argument("--batch-size", type=int, default=RunOptions.batch_size)
    profile.add_argument(
        "--spread", action="store_true", help="send one sheet by many tasks"
    )
    profile.add_argument("--concurrency", type=int, default=PROFILE_POLICY.concurrency)
    profile.add_argument(
        "--retry-delay", type=float, default=PROFILE_POLICY.delay_seconds
    )

    progress = subparsers.add_parser(
        "progress", help="show how far a profile run's sheets have got"
    )
    progress.set_defaults(action=_progress)
    progress.add_argument(
        "run", help="the --out folder of a profile stage, running or ended"
    )

    sync = add_stage(
        "sync", _run_sync, "write listing and organization ids onto stored profiles"
    )
    sync.add_argument(
        "listings", nargs="?", help="path of the listings, unless options say where"
    )
    sync.add_argument(
        "--format", default="parquet", help="any Spark source, such as jdbc"
    )
    sync.add_argument("--option", action="append", default=[], metavar="KEY=VALUE")

    for command in (draft, accept, clean, listing, profile):
        command.add_argument(
            "files", help="folder of CSV and .xlsx files, or of an earlier stage"
        )
    for command in (clean, listing):
        command.add_argument("--addresses", help="folder of the address cache")
        command.add_argument(
            "--geocoder", metavar="URL", help="holding {lat} and {lon}"
        )
        command.add_argument(
            "--lookups-per-second", type=float, default=30, help="at most"
        )
    for command in (profile, sync):
        command.add_argument(
            "--store", required=True, help="folder of the profile store"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        _describe_jobs(options.job)
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("signyard").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            create_local_session(os.cpu_count())
            if options.local
            else get_or_create_session()
        )
    with scratch_scope():
        return options.action(spark, options)

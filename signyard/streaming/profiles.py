"""Streaming jobs that update the profile store from incoming inventory or service replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signyard.functions.times import audit_timestamp
from signyard.operators.calls import CallPolicy, Service
from signyard.plans.profiles.batches import (
    plan_batches,
    select_profile_input,
    to_requests,
)
from signyard.plans.profiles.live import BatchWriter, finalize_inbox
from signyard.plans.profiles.replies import CALL_KEY, explode_answers, with_answers
from signyard.plans.profiles.results import outcomes_with_skipped
from signyard.plans.profiles.services import PROFILE_POLICY, send_batches
from signyard.plans.profiles.store import (
    ARRIVAL_ORDER,
    ProfileStore,
    get_latest_successful_profiles,
)
from signyard.sources.folders import Folder, kept_on_failure
from signyard.sources.tables import create_empty_df
from signyard.sources.workspace import materialize, run_concurrently
from signyard.streaming.runner import QueuedStream, start_bounded_stream, start_stream

RESULT_SCHEMA = (
    "row_id bigint, sheet_id bigint, billboard_id string, status string, error string, "
    "title string, profile string, computed_at timestamp, micro_batch bigint"
)
ROWS_PER_MICRO_BATCH = 160_000


class EnrichmentStream:
    """Sends incoming inventory to the profile service and stores one result per row."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self._results_dir = f"{out_dir}/results"

    def start(
        self,
        inventory: DataFrame,
        service: Service,
        store: ProfileStore,
        skip: DataFrame | None = None,
        policy: CallPolicy = PROFILE_POLICY,
        interval: str | None = None,
        max_rows: int = ROWS_PER_MICRO_BATCH,
    ) -> QueuedStream:
        """Enrich a stream of inventory, skipping sites whose id is in ``skip``.

        Each profile is stored as soon as it is received, and results are appended at least every
        ``max_rows`` rows. A replayed micro-batch reuses its saved replies, retries only the calls
        that were in flight, and appends only the missing results.
        """
        may_be_replay = Folder(self.spark, self._results_dir).exists()

        def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            existing = (
                self.results().filter(F.col("micro_batch") == batch_id)
                if may_be_replay
                else None
            )
            may_be_replay, replies_dir = False, f"{self.out_dir}/replies/{batch_id}"
            # Replies are deleted last, so results without replies mean the batch already completed.
            if not (
                existing is None
                or Folder(self.spark, replies_dir).exists()
                or existing.isEmpty()
            ):
                return
            plan, writer = materialize(plan_batches(batch_df, skip)), BatchWriter(store)
            with kept_on_failure(self.spark, replies_dir):
                requests = to_requests(plan, f"batch{batch_id}-")
                replies = send_batches(
                    requests, service, policy, replies_dir, watcher=writer
                )
                completed_calls = materialize(replies)
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: self._append(
                        outcomes_with_skipped(plan, completed_calls), batch_id, existing
                    ),
                    lambda: finalize_inbox(store, completed_calls),
                )

        sites = select_profile_input(inventory)
        return start_bounded_stream(
            sites, enrich_batch, self.out_dir, max_rows, interval
        )

    def results(self) -> DataFrame:
        """Return the outcome of every row processed so far, read from a single Parquet table."""
        if not Folder(self.spark, self._results_dir).exists():
            return create_empty_df(self.spark, RESULT_SCHEMA)
        return self.spark.read.schema(RESULT_SCHEMA).parquet(self._results_dir)

    def _append(
        self, outcomes: DataFrame, batch_id: int, existing: DataFrame | None
    ) -> None:
        if existing is not None:
            outcomes = outcomes.join(existing, ["sheet_id", "row_id"], "left_anti")
        audit_columns = {
            "computed_at": audit_timestamp(None),
            "micro_batch": F.lit(batch_id).cast("long"),
        }
        outcomes.withColumns(audit_columns).write.mode("append").parquet(
            self._results_dir
        )


def start_reply_upserts(
    replies: DataFrame, store: ProfileStore, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert successful profiles from replies that may be late, out of order or duplicated.

    The stream keeps each site's latest profile in state, so an older one never overwrites it.
    """
    answers = explode_answers(with_answers(replies), *CALL_KEY, "received_at")
    latest_profiles = get_latest_successful_profiles(
        answers, ARRIVAL_ORDER, F.col("received_at")
    )
    return start_stream(
        latest_profiles, lambda df, _: store.profiles.upsert(df), out_dir, interval
    )

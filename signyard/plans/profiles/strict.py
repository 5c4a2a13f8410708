"""Fail-fast profile job: no sites are skipped, and each sheet stops at its first failed batch."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.calls import CallPolicy, RequestChain, Service
from signyard.operators.groups import salted_lookup
from signyard.plans.profiles.batches import (
    BATCH,
    plan_batches,
    select_profile_input,
    to_requests,
)
from signyard.plans.profiles.live import BatchWriter, finalize_inbox
from signyard.plans.profiles.replies import explode_answers
from signyard.plans.profiles.services import PROFILE_POLICY, send_batches
from signyard.plans.profiles.store import ProfileStore
from signyard.sources.workspace import materialize

FAIL_FAST_BATCH_SIZE = 25


def run_fail_fast(
    inventory: DataFrame,
    service: Service,
    store: ProfileStore,
    policy: CallPolicy = PROFILE_POLICY,
    batch_size: int = FAIL_FAST_BATCH_SIZE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store successful results up to each sheet's first failed batch; return a per-sheet summary.

    Each sheet has one batch in flight at a time regardless of its size, so no batch is sent after
    a failure. Different sheets run in parallel.
    """
    sites = select_profile_input(inventory)
    batch_writer = BatchWriter(store, as_of)
    existing_ids = store.profiles.read().selectExpr(
        "billboard_id", "true AS was_stored"
    )
    requests = to_requests(plan_batches(sites, batch_size=batch_size))
    sent_batches = send_batches(
        requests,
        service,
        policy,
        chain=RequestChain(*BATCH, breaks=True),
        watcher=batch_writer,
    )
    finished_batches = materialize(sent_batches.select(*BATCH, "answers", "failure"))
    finalize_inbox(store, finished_batches, as_of)

    failures = finished_batches.filter("failure IS NOT NULL")
    first_failures = failures.groupBy("sheet_id").agg(
        F.min("batch_num").alias("failed_batch")
    )
    successes = explode_answers(finished_batches, *BATCH).filter("status = 'success'")
    site_counts = successes.groupBy("sheet_id", "billboard_id").count()
    flagged_counts = salted_lookup(
        site_counts, existing_ids, ["billboard_id"], ["sheet_id"], keys_like=sites
    )
    success_counts = flagged_counts.groupBy("sheet_id").agg(
        F.sum("count").alias("successes"),
        F.count("billboard_id").alias("stored_ids"),
        F.expr("count(billboard_id) - count(was_stored) AS new_ids"),
    )
    batch_counts = sites.groupBy("sheet_id").agg(
        F.expr(f"(count(*) - 1) DIV {batch_size} + 1 AS total_batches")
    )
    return (
        batch_counts.join(first_failures, "sheet_id", "left")
        .join(success_counts, "sheet_id", "left")
        .selectExpr(
            "sheet_id",
            "total_batches",
            "nvl(failed_batch - 1, total_batches) AS completed_batches",
            "failed_batch",
            *(
                f"nvl({name}, 0) AS {name}"
                for name in ("successes", "stored_ids", "new_ids")
            ),
            "if(failed_batch IS NULL, 'Completed', 'Failed') AS status",
        )
    )

"""Fetch batch results from the profile service or from its recorded calls.

Both produce a table of finished batches: the rows that were sent, the number of ``calls``, and
either the accepted ``answers`` or the last ``failure`` with the request payload.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.calls import (
    CallPolicy,
    RequestChain,
    Service,
    CallListener,
    call_service,
)
from signyard.plans.profiles.batches import BATCH
from signyard.plans.profiles.replies import is_unusable, with_answers

PROFILE_POLICY = CallPolicy(retries=3, delay_seconds=60.0)


def send_batches(
    requests: DataFrame,
    service: Service,
    policy: CallPolicy = PROFILE_POLICY,
    replies_dir: str | None = None,
    chain: RequestChain | None = None,
    watcher: CallListener = CallListener(),
    label: str | None = None,
) -> DataFrame:
    """Eagerly send each request to the service, retrying unusable replies; see ``call_service``."""
    outgoing = requests.drop("image_urls")
    replies = call_service(
        outgoing, service, policy, is_unusable, replies_dir, chain, watcher, label
    )
    return with_answers(replies).selectExpr(
        *BATCH,
        "row_ids",
        "billboard_ids",
        "calls",
        "label",
        "answers",
        "coalesce(exception, failure) AS failure",
        "if(answers IS NULL, payload, NULL) AS payload",
    )


def join_recorded_calls(
    batches: DataFrame, calls: DataFrame, policy: CallPolicy = PROFILE_POLICY
) -> DataFrame:
    """Left join each batch to the ``answers`` of its first usable recorded call."""
    first_usable_calls = (
        calls.filter(
            F.col("attempt").between(1, policy.retries + 1) & F.isnotnull("answers")
        )
        .groupBy(*BATCH)
        .agg(F.min_by("answers", "attempt").alias("answers"))
    )
    return batches.join(first_usable_calls, BATCH, "left")

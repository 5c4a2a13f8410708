"""Write each batch's successful results to the store as soon as its reply arrives."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from signyard.functions.times import audit_timestamp
from signyard.operators.calls import Reply, Request, CallListener
from signyard.plans.profiles.batches import BATCH
from signyard.plans.profiles.log import BatchPrinter
from signyard.plans.profiles.replies import answers_in, explode_answers
from signyard.plans.profiles.store import (
    RUN_ORDER,
    ProfileStore,
    get_latest_successful_profiles,
)


class BatchWriter(CallListener):
    """Stores and logs each batch synchronously within the task that sent it.

    The constructor opens the store's inbox. ``finalize_inbox`` closes it once all batches finish.
    """

    def __init__(
        self,
        store: ProfileStore,
        as_of: datetime | None = None,
        printer: BatchPrinter | None = None,
    ):
        self._inbox = store.profiles.open_inbox()
        self._as_of = as_of
        self._printer = printer

    def starting(self, request: Request) -> None:
        if self._printer:
            self._printer.starting(request)

    def failed(
        self, request: Request, attempt: int, reply: Reply, exception: str | None
    ) -> None:
        if self._printer:
            reason = (
                exception
                or f"no usable reply, HTTP status {reply.http_status or 'none'}"
            )
            self._printer.failed(request, attempt, reason)

    def answered(self, request: Request, reply: Reply) -> None:
        results = answers_in(reply)
        if self._printer:
            self._printer.answered(request, results)
        metadata = {name: request[name] for name in BATCH}
        metadata["computed_at"] = (
            (self._as_of or datetime.now(UTC)).astimezone(UTC).isoformat()
        )
        self._inbox.append(
            *(
                {
                    "billboard_id": result.billboard_id,
                    "profile": result.profile,
                    "pos": pos,
                }
                | metadata
                for pos, result in enumerate(results, start=1)
                if result.is_success and result.billboard_id is not None
            )
        )
        if self._printer:
            self._printer.stored(request)


def finalize_inbox(
    store: ProfileStore, finished_batches: DataFrame, as_of: datetime | None = None
) -> None:
    """Replace the inbox with each site's latest successful result across all of a run's batches.

    Batches from before a restart are included, so interruptions never change which result is kept.
    """
    results = explode_answers(finished_batches, *BATCH)
    store.profiles.close_inbox(
        get_latest_successful_profiles(results, RUN_ORDER, audit_timestamp(as_of))
    )

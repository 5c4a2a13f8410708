"""Call an external service from the executors, with bounded retries and concurrency.

Requests are materialized as a queue and processed by one Spark job, regardless of volume. Tasks
persist each reply on arrival. A restarted job anti-joins the queue with the saved replies, and a
retried task skips the requests it already completed. Only calls in flight during a crash are
repeated, so requests should carry a stable id for idempotency. Speculative execution would
duplicate calls and must be disabled.
"""

import heapq
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.sources.folders import Folder
from signyard.sources.spool import SpoolWriter, read_spool
from signyard.sources.workspace import materialize, create_scratch_folder

Request = dict[str, Any]
# A task starts no new requests while this many are awaiting a retry: the service is likely down.
MAX_WAITING = 8
# The same applies while this many are blocked behind an earlier request in their chain.
MAX_HELD = 256

_SAVED_REPLY_SCHEMA = (
    "_key string, failed boolean, calls int, http_status int, body string, exception string, "
    "label string"
)
_OPEN, _ANSWERED, _FAILED = range(3)


class Reply(NamedTuple):
    """A service response. ``http_status`` is None if no response was received."""

    http_status: int | None
    body: str | None


@dataclass(frozen=True)
class Service:
    """A service whose ``call`` maps a request and a 1-based attempt number to a reply.

    ``prepare`` can first add columns to the request DataFrame, so that any data the service needs
    is joined in instead of copied to every executor.
    """

    call: Callable[[Request, int], Reply]
    prepare: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class CallPolicy:
    """Retry, concurrency and rate limit settings for a service.

    The first retry waits ``delay_seconds``, and each later one multiplies the delay by ``backoff``.
    Each of the ``concurrency`` tasks sleeps ``pause_seconds`` before a call to limit the rate.
    """

    retries: int = 3
    delay_seconds: float = 60.0
    backoff: float = 1.0
    concurrency: int = 5
    pause_seconds: float = 0.0

    def __post_init__(self) -> None:
        if (
            min(self.retries, self.delay_seconds, self.pause_seconds) < 0
            or self.concurrency < 1
        ):
            raise ValueError(f"Impossible call policy: {self}")

    def wait_before(self, attempt: int) -> float:
        """Return the delay in seconds before the given attempt."""
        if attempt == 1:
            return self.pause_seconds
        return max(
            self.pause_seconds, self.delay_seconds * self.backoff ** (attempt - 2)
        )


class RequestChain(NamedTuple):
    """Ordering constraint: requests in the same ``group`` run sequentially, sorted by ``order``.

    Different groups run concurrently. If ``breaks`` is set, a chain stops at its first failed
    request.
    """

    group: str
    order: str
    breaks: bool = False


class CallListener:
    """Request lifecycle callbacks, invoked inside the calling task. The defaults are no-ops."""

    def starting(self, request: Request) -> None:
        """Called before the first attempt."""

    def failed(
        self, request: Request, attempt: int, reply: Reply, exception: str | None
    ) -> None:
        """Called after each failed attempt, whether or not it will be retried."""

    def answered(self, request: Request, reply: Reply) -> None:
        """Called on an accepted reply. The request is resent if the task dies in this callback."""


def call_service(
    requests: DataFrame,
    service: Service,
    policy: CallPolicy,
    should_retry: Callable[[Reply], bool],
    replies_dir: str | None = None,
    chain: RequestChain | None = None,
    watcher: CallListener = CallListener(),
    label: str | None = None,
) -> DataFrame:
    """Eagerly call the service for each of the distinct requests with no reply in ``replies_dir``.

    Each of the ``policy.concurrency`` tasks makes one call at a time. Returns all completed
    requests with the number of ``calls``, whether they ``failed`` permanently, the last reply or
    ``exception``, and the ``label`` of the job that sent them. Reading the result makes no calls.
    """
    spark, call = requests.sparkSession, service.call
    replies_dir = replies_dir or create_scratch_folder(spark, "replies")
    spool_uri = Folder(spark, f"{replies_dir}/{uuid.uuid4().hex}").uri()
    queue = materialize(requests.withColumn("_key", F.md5(F.to_json(F.struct("*")))))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spool = SpoolWriter(f"{spool_uri}/{TaskContext.get().partitionId()}")
        caller = _PartitionCaller(call, policy, should_retry, chain, watcher)
        for turn, request, outcome in caller.run(
            caller.unfinished(_iter_requests(batches), spool.earlier())
        ):
            spool.append(
                {"_key": request["_key"], "turn": turn, "label": label, **outcome}
            )
        yield from ()

    pending = _get_pending_requests(queue, replies_dir, chain)
    prepared = service.prepare(pending) if service.prepare else pending
    # Interleave a partition's chains so that one awaiting a retry does not block the others.
    keys = [chain.order, chain.group] if chain else ["_key"]
    partitioned = prepared.repartition(
        policy.concurrency, keys[-1]
    ).sortWithinPartitions(*keys)
    partitioned.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()

    saved = read_spool(spark, replies_dir, _SAVED_REPLY_SCHEMA)
    # Deduplicate replies: a task marked as lost may have kept running and written a second one.
    replies = saved.groupBy("_key").agg(
        F.min(F.struct(*saved.columns[1:])).alias("reply")
    )
    return queue.join(replies, "_key").select(*requests.columns, "reply.*")


def _get_pending_requests(
    queue: DataFrame, replies_dir: str, chain: RequestChain | None
) -> DataFrame:
    if not Folder(queue.sparkSession, replies_dir).names("*"):
        return queue
    saved = read_spool(queue.sparkSession, replies_dir, _SAVED_REPLY_SCHEMA)
    pending = queue.join(saved, "_key", "left_anti")
    if not (chain and chain.breaks):
        return pending
    failed_groups = queue.join(saved.filter("failed"), "_key", "left_semi").select(
        chain.group
    )
    return salted_lookup(
        pending, failed_groups, [chain.group], [chain.order], "left_anti", queue
    )


def _iter_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[Request]:
    for batch in batches:
        for start in range(0, len(batch), MAX_HELD):
            yield from batch.slice(start, MAX_HELD).to_pylist()


class _PartitionCaller:
    """Sends one partition's requests. ``turn`` is a request's index, stable across task retries."""

    def __init__(
        self,
        call: Callable[[Request, int], Reply],
        policy: CallPolicy,
        should_retry: Callable[[Reply], bool],
        chain: RequestChain | None = None,
        watcher: CallListener = CallListener(),
    ):
        self._call = call
        self._policy = policy
        self._should_retry = should_retry
        self._chain, self._watcher = chain, watcher
        self._broken = set()

    def unfinished(
        self, requests: Iterable[Request], saved_replies: Iterable[dict]
    ) -> Iterator[tuple[int, Request]]:
        """Yield requests not completed by earlier task attempts, using one state byte per turn."""
        states = bytearray()
        for record in saved_replies:
            states.extend(bytes(max(record["turn"] + 1 - len(states), 0)))
            states[record["turn"]] = _FAILED if record["failed"] else _ANSWERED
        for turn, request in enumerate(requests):
            if turn >= len(states) or states[turn] == _OPEN:
                yield turn, request
            elif states[turn] == _FAILED:
                self._give_up(request)

    def run(
        self, turns: Iterator[tuple[int, Request]]
    ) -> Iterator[tuple[int, Request, dict]]:
        """Send requests and yield their outcomes. A pending retry lets other chains proceed."""
        heap, blocked = [], {}
        while True:
            is_retry_due = bool(heap) and heap[0][0] <= time.monotonic()
            has_capacity = (
                len(heap) < MAX_WAITING and sum(map(len, blocked.values())) < MAX_HELD
            )
            if has_capacity and not is_retry_due and (next_item := next(turns, None)):
                if (group := self._group(*next_item)) in blocked:
                    blocked[group].append(next_item)
                elif group not in self._broken:
                    blocked[group] = deque()
                    heapq.heappush(heap, (0, *next_item, 1))
                continue
            if not heap:
                return
            due_at, turn, request, attempt = heapq.heappop(heap)
            outcome = self._attempt(request, attempt, due_at)
            if outcome["failed"] and attempt <= self._policy.retries:
                due_at = time.monotonic() + self._policy.wait_before(attempt + 1)
                heapq.heappush(heap, (due_at, turn, request, attempt + 1))
                continue
            yield turn, request, outcome
            if outcome["failed"]:
                self._give_up(request)
            if (
                blocked[group := self._group(turn, request)]
                and group not in self._broken
            ):
                heapq.heappush(heap, (0, *blocked[group].popleft(), 1))
            else:
                del blocked[group]

    def _attempt(self, request: Request, attempt: int, due_at: float) -> dict:
        if (delay := max(due_at - time.monotonic(), self._policy.pause_seconds)) > 0:
            time.sleep(delay)
        if attempt == 1:
            self._watcher.starting(request)
        try:
            reply, exception = Reply(*self._call(request, attempt)), None
        except Exception as error:
            reply, exception = Reply(None, None), f"{type(error).__name__}: {error}"
        if failed := self._should_retry(reply):
            self._watcher.failed(request, attempt, reply, exception)
        else:
            self._watcher.answered(request, reply)
        return {
            "failed": failed,
            "calls": attempt,
            **reply._asdict(),
            "exception": exception,
        }

    def _group(self, turn: int, request: Request) -> object:
        return request[self._chain.group] if self._chain else turn

    def _give_up(self, request: Request) -> None:
        if self._chain and self._chain.breaks:
            self._broken.add(request[self._chain.group])


def replay(request: Request, attempt: int) -> Reply:
    """Return this attempt's recorded reply, as added to the request by ``Service.prepare``."""
    for recorded in request["recorded"] or ():
        if recorded["attempt"] == attempt:
            return Reply(recorded["http_status"], recorded["body"])
    return Reply(None, None)

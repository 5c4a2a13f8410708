"""Offline profile services for dry runs and for replaying earlier runs."""

import json
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.calls import CallPolicy, Reply, Request, Service, replay
from signyard.plans.profiles.batches import BATCH
from signyard.plans.profiles.services import PROFILE_POLICY


def make_replay_service(
    replies: DataFrame, policy: CallPolicy = PROFILE_POLICY
) -> Service:
    """Create a service that replays the recorded reply for each sheet, batch and attempt."""
    recorded = (
        replies.filter(F.col("attempt").between(1, policy.retries + 1))
        .groupBy(*BATCH)
        .agg(
            F.collect_set(F.struct("attempt", "http_status", "body")).alias("recorded")
        )
    )
    return Service(
        replay, prepare=lambda requests: requests.join(recorded, BATCH, "left")
    )


def make_dry_run_service() -> Service:
    """Create a mock service that uses each site's location as its profile title.

    Sites with missing coordinates are rejected.
    """
    return Service(_mock_batch_reply)


def make_latitude_checking_service() -> Service:
    """Create a dry-run service that also rejects latitudes outside [-90, 90]."""
    return Service(partial(_mock_batch_reply, max_latitude=90))


def make_flaky_service(plan: DataFrame) -> Service:
    """Create a dry-run service that fails each planned batch once per site without an image."""
    outages = plan.groupBy(*BATCH).agg(
        F.count_if(F.isnull("image_urls")).alias("outages")
    )

    def call(request: Request, attempt: int) -> Reply:
        is_down = attempt <= request["outages"]
        return Reply(503, None) if is_down else _mock_batch_reply(request, attempt)

    return Service(call, prepare=lambda requests: requests.join(outages, BATCH, "left"))


def _mock_batch_reply(
    request: Request, _attempt: int, max_latitude: float = math.inf
) -> Reply:
    sites = json.loads(request["payload"])["billboards"]
    results = [
        {"billboard_id": s["billboard_id"], **_mock_site_result(s, max_latitude)}
        for s in sites
    ]
    return Reply(200, json.dumps({"batch_id": request["batch_id"], "results": results}))


def _mock_site_result(site: dict, max_latitude: float) -> dict:
    if site["lat"] is None or site["lon"] is None or abs(site["lat"]) > max_latitude:
        return {"status": "error", "error": "no position"}
    return {"status": "success", "profile": {"title": site["location"]}}

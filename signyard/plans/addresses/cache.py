"""A persistent address cache that ensures each point is geocoded only once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.operators.calls import CallPolicy, Reply, Service, call_service, replay
from signyard.operators.groups import top_n_per_group
from signyard.plans.addresses.replies import (
    ADDRESS_PARTS,
    POINT_COLUMNS,
    parse_geocode_responses,
)
from signyard.sources.published import Journal
from signyard.sources.workspace import scratch_scope

CACHE_SCHEMA = "lat double, lon double, calls int, formatted string, city string, area string, street string"
# Retryable HTTP status codes.
TRANSIENT_STATUSES = (500, 502, 503, 504)
GEOCODER_POLICY = CallPolicy(retries=3, delay_seconds=0.5, backoff=2.0, concurrency=5)


class AddressCache:
    """Addresses keyed by point. Failed lookups are also cached to avoid paying for them again."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path, CACHE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the cached addresses with the number of geocoder ``calls`` made for each point."""
        return self._journal.read()

    def seed(self, addresses: DataFrame) -> None:
        """Seed the cache from an existing address table if the cache is empty."""
        if not self._journal.labels():
            seed_df = addresses.select(
                *POINT_COLUMNS, F.lit(0).alias("calls"), *ADDRESS_PARTS
            )
            self._journal.append(seed_df, "seed")

    def refresh(
        self, sites: DataFrame, geocoder: Service, policy: CallPolicy = GEOCODER_POLICY
    ) -> DataFrame:
        """Geocode the sites' uncached points and return the full cache with an ``origin`` column.

        Requests contain ``lat`` and ``lon`` and come from a persisted queue that is hash-partitioned
        across the calling tasks. Responses are persisted as they arrive, so rerunning an interrupted
        refresh repeats only the in-flight lookups.
        """
        cached_df = self.read()
        cache_misses = (
            sites.select(*POINT_COLUMNS)
            .dropna()
            .distinct()
            .join(cached_df, POINT_COLUMNS, "left_anti")
        )
        with self._journal.saved_replies() as replies_dir, scratch_scope():
            replies = call_service(
                cache_misses, geocoder, policy, _is_transient, replies_dir
            )
            resolved_df = parse_geocode_responses(
                replies, *POINT_COLUMNS, "calls"
            ).drop("found")
            resolved_df = self._journal.append(resolved_df, uuid.uuid4().hex)
        existing_df = cached_df.selectExpr(
            *POINT_COLUMNS, "'cached' AS origin", "0 AS calls", *ADDRESS_PARTS
        )
        return existing_df.union(
            resolved_df.selectExpr(
                *POINT_COLUMNS, "'resolved'", "calls", *ADDRESS_PARTS
            )
        )


def _is_transient(reply: Reply) -> bool:
    return reply.http_status in TRANSIENT_STATUSES


def recorded_geocoder(
    replies: DataFrame, policy: CallPolicy = GEOCODER_POLICY
) -> Service:
    """Build a geocoder that replays a point's n-th recorded response on its n-th call."""
    attempts = top_n_per_group(
        replies,
        POINT_COLUMNS,
        ["fetched_at", "reply_id"],
        policy.retries + 1,
        "attempt",
    )
    replies_by_point = attempts.groupBy(*POINT_COLUMNS).agg(
        F.collect_list(F.struct("attempt", "http_status", "body")).alias("recorded")
    )
    return Service(
        replay,
        prepare=lambda points: points.join(replies_by_point, POINT_COLUMNS, "left"),
    )

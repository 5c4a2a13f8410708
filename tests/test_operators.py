"""Test the skew-safe operators against brute-force results on data with one dominant group."""

import itertools
import os
import random
import statistics
import uuid
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import functions as F

from signyard.functions.sphere import to_point
from signyard.operators import calls, groups, ordered
from signyard.operators.calls import (
    CallPolicy,
    RequestChain,
    Reply,
    Service,
    call_service,
)
from signyard.operators.components import connected_components
from signyard.operators.medians import exact_medians
from signyard.operators.proximity import cluster_by_distance, find_nearest
from signyard.operators.spelling import edit_distance_join
from tests.support import (
    make_df,
    reference_connected_components,
    haversine_metres,
    collect_rows,
    values,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
ROW_COUNT = 1_500_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 100) AS key"
    )


def largest_task_share(df, column):
    by_partition = df.groupBy(F.spark_partition_id().alias("task"))
    partition_sizes = values(by_partition.agg(F.count(column).alias("n")), "task", "n")
    assert sum(partition_sizes.values()) == ROW_COUNT
    return max(partition_sizes.values()) / ROW_COUNT


def test_hot_keys_are_spread_across_partitions_without_aqe(configure, skewed):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    counts_df = skewed.groupBy("key").count()
    totals_df = groups.group_totals(skewed, ["key"], "id", count=F.count("*"))
    assert largest_task_share(skewed.join(counts_df, "key"), "count") > 0.33
    for result_df in (
        groups.salted_lookup(skewed, counts_df, ["key"], ["id"]),
        groups.attach(skewed, totals_df, ["key"], "id"),
        ordered.with_row_number(skewed, ["key"], "id", "count"),
    ):
        assert largest_task_share(result_df, "count") < 0.1


def test_aqe_splits_skewed_lookup_join_against_aggregates(configure, skewed):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined_df = groups.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert largest_task_share(joined_df, F.col("count") + F.col("id")) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_join_results(spark, how):
    keys = [None, 0.0, -0.0, 1.5, 2.5] * 50 + [float(n) for n in range(3, 200)]
    df = make_df(
        spark, "id long, key double", [{"id": n, "key": k} for n, k in enumerate(keys)]
    )
    names = {None: "null", 0.0: "zero", 1.5: "hot", 7.0: "rare"}
    lookup_df = make_df(
        spark, "key double, name string", [{"key": k, "name": names[k]} for k in names]
    )
    joined_rows = collect_rows(
        groups.salted_lookup(df, lookup_df, ["key"], ["id"], how)
    )
    expected = [
        (row_id, names.get(key) if how in ("left", "inner") else None)
        for row_id, key in enumerate(keys)
        if how == "left" or (key in names) != (how == "left_anti")
    ]
    assert sorted((row["id"], row.get("name")) for row in joined_rows) == expected


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_preserves_columns_that_collide_with_internal_names(spark):
    df = spark.range(30).selectExpr(
        "id", "0 AS key", "'a' AS _salt", "'b' AS _LOOKUP_key"
    )
    lookup_df = spark.range(1).selectExpr("0 AS key", "'c' AS name")
    joined_df = groups.salted_lookup(df, lookup_df, ["key"], ["id"])
    assert sorted(map(tuple, joined_df.collect())) == [
        (n, 0, "a", "b", "c") for n in range(30)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_carry_across_blocks(spark, inclusive):
    rng = random.Random(1)
    positions = [*rng.sample(range(-300_000, 300_000), 600), -(2**63), 2**63 - 1]
    positions += rng.sample(range(2**20, 2**40), 300)
    rows = [
        {
            "g": rng.choice("aabc"),
            "at": position,
            "v": rng.choice([None] * 9 + [position % 7]),
        }
        for position in positions
    ]
    expected = {}
    state = defaultdict(lambda: (0, None))
    for row in sorted(rows, key=lambda row: row["at"]):
        previous = state[row["g"]]
        if row["v"] is not None:
            state[row["g"]] = (previous[0] + row["v"], row["v"])
        expected[row["at"]] = state[row["g"]] if inclusive else previous
    df = make_df(spark, "g string, at long, v long", rows)
    value = F.col("v")
    result_df = ordered.running(
        df, ["g"], F.col("at"), {"sum": value}, {"last": value}, inclusive
    )
    assert values(result_df, "at", "sum", "last") == expected


def test_ranks_continue_across_partitions(spark, configure):
    configure(NO_BROADCAST_CONF)
    rows = [{"g": min(n % 5, 1), "word": f"{n * 7919 % 1000:x}"} for n in range(1000)]
    df = make_df(spark, "g int, word string", rows)
    ranked_df = ordered.with_rank(df, ["g"], [F.desc("word")], "rank")
    expected = {
        word: rank
        for g in (0, 1)
        for rank, word in enumerate(
            sorted(r["word"] for r in rows if r["g"] == g)[::-1], start=1
        )
    }
    assert values(ranked_df, "word", "rank") == expected


def test_medians_are_exact(spark):
    rng = random.Random(2)
    samples = {
        None: [1.0, 2.0, 3.0, 10.0],
        "one": [-4.0],
        "halves": [1.0, 1.000001] * 50 + [9e9, 9.000001e9] * 50,
        "one band": [1e6 + n * 1e-6 for n in range(500)],
        "bands within bands": [1 + 2.0**-n for n in range(13, 53)] + [1.0] * 30,
        "around zero": [-1e-9, -0.0, 0.0, 1e-9, 5.0, -7.0],
        "ties": [rng.choice([0.0, 15000.0, 42000.0]) for _ in range(3000)],
    }
    samples |= {
        f"g{n}": [rng.gauss(0, 10**n) for _ in range(n * 37 + 2)] for n in range(12)
    }
    rows = [{"g": g, "v": v} for g, sample in samples.items() for v in [*sample, None]]
    df = make_df(spark, "g string, v double", [*rows, {"g": "no values"}])
    actual = values(
        exact_medians(df, ["g"], "v", "median"), "g", "median", "value_count"
    )
    assert actual == {
        g: (statistics.median(sample), len(sample)) for g, sample in samples.items()
    }


def test_weighted_median_treats_weights_as_row_counts(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (9.0, 2)], "v double, n long")
    assert exact_medians(df, [], "v", "median", weight="n").collect() == [(1.5, 6)]


@pytest.mark.parametrize("small_graph", [0, 1_000_000])
def test_connected_components_of_path_star_and_random_graphs(spark, small_graph):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1500)]
    edges += [(rng.randrange(-600, 0), rng.randrange(-600, 0)) for _ in range(300)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = values(connected_components(edges_df, small_graph), "node", "component")
    expected = reference_connected_components(itertools.chain(*edges), edges)
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_edit_distance_join_finds_all_pairs_within_threshold(spark):
    @cache
    def distance(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(
            distance(a[1:], b) + 1,
            distance(a, b[1:]) + 1,
            distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices("abé📨", k=rng.randrange(8))) for _ in range(250)}
    )
    words_df = make_df(spark, "text string", [{"text": word} for word in words])
    actual = edit_distance_join(words_df, words_df.toDF("known"), 2).collect()
    expected = [
        (a, b, distance(a, b)) for a in words for b in words if distance(a, b) <= 2
    ]
    assert sorted(map(tuple, actual)) == expected


def generate_random_points(rng, count, lat, lon, max_offset_degrees):
    def jitter(value):
        return round(value + rng.uniform(-max_offset_degrees, max_offset_degrees), 6)

    return [
        {"lat": min(jitter(lat), 90.0), "lon": (jitter(lon) + 180) % 360 - 180}
        for _ in range(count)
    ]


def make_points_df(spark, rows):
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows)]
    df = make_df(spark, "id long, lat double, lon double", rows_with_ids)
    return df.withColumns({"point": to_point(), "kind": F.col("id") % 2})


@pytest.mark.parametrize("crowded", [3, 10_000])
def test_find_nearest_matches_brute_force(spark, crowded):
    rng = random.Random(5)
    centres = [(0, 0), (35, 180), (89.999, 0), (-70, -60)]
    targets = [
        row
        for centre in centres
        for row in generate_random_points(rng, 15, *centre, 0.004)
    ]
    targets += generate_random_points(rng, 300, 35, 180, 0.0002) + targets[:20]
    origins = [
        row
        for centre in centres
        for row in generate_random_points(rng, 60, *centre, 0.006)
    ]

    expected = {}
    for origin, kind in itertools.product(origins, (0, 1)):
        candidates = [
            (round(haversine_metres(origin, row), 6), n)
            for n, row in enumerate(targets)
        ]
        distance, target_id = min(candidates[kind::2])
        if distance <= 250:
            expected[origin["lat"], origin["lon"], kind] = target_id, pytest.approx(
                distance, abs=1e-5
            )
    nearest_df = find_nearest(
        make_points_df(spark, origins),
        make_points_df(spark, targets),
        250,
        ["kind"],
        crowded,
    )
    assert {tuple(row[:3]): tuple(row[3:]) for row in nearest_df.collect()} == expected


def test_cluster_by_distance_matches_brute_force_on_chained_dense_clusters(spark):
    rng = random.Random(6)
    rows = generate_random_points(rng, 150, 60, 180, 0.0015)
    for step in range(20):
        rows += generate_random_points(rng, 40, 10 + step * 0.000262, 20, 0.00002)
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if a % 2 == b % 2 and haversine_metres(rows[a], rows[b]) <= 25
    ]
    expected = reference_connected_components(range(len(rows)), edges)
    actual = values(
        cluster_by_distance(make_points_df(spark, rows), ["kind"], 25),
        "id",
        "component",
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_calls_respect_retry_and_concurrency_limits(spark):
    def fake_call(request, attempt):
        if attempt <= request["id"] % 6:
            raise TimeoutError("slow")
        return Reply(200, str(TaskContext.get().partitionId()))

    policy = CallPolicy(delay_seconds=0, concurrency=2)
    replies_df = call_service(
        spark.range(60), Service(fake_call), policy, lambda r: r[0] != 200
    )
    replies = collect_rows(replies_df)
    assert {row["body"] for row in replies} == {"0", "1", None}
    assert {row["id"]: (row["calls"], row["exception"]) for row in replies} == {
        n: (n % 6 + 1, None) if n % 6 < 4 else (4, "TimeoutError: slow")
        for n in range(60)
    }


def test_breaking_chain_skips_remaining_requests_after_failure(spark, tmp_path):
    def fake_call(request, _attempt):
        (tmp_path / f"{request['id']}.{uuid.uuid4().hex}").touch()
        return Reply(500 if request["id"] == 4 else 200, "")

    requests_df = spark.range(10).withColumn("lane", F.col("id") % 2)
    policy = CallPolicy(delay_seconds=0, concurrency=1)
    replies_dir = f"{tmp_path}/replies"
    chain = RequestChain("lane", "id", breaks=True)
    for _restart in range(2):
        call_service(
            requests_df,
            Service(fake_call),
            policy,
            lambda r: r[0] != 200,
            replies_dir,
            chain,
        )
    call_counts = Counter(int(path.stem) for path in tmp_path.glob("*.*"))
    assert call_counts == {4: 4} | dict.fromkeys([0, 2, 1, 3, 5, 7, 9], 1)


def test_restart_after_many_replies_repeats_only_the_in_flight_call(spark, tmp_path):
    call_log = tmp_path / "made"
    outage_marker = tmp_path / "down"

    def fake_call(request, _attempt):
        with call_log.open("a") as log_file:
            crash_threshold_reached = log_file.tell() >= 7 * 100_000
            log_file.write(f"{request['id']:06}\n")
        if crash_threshold_reached and outage_marker.exists():
            os._exit(1)
        return Reply(200, str(request["id"]))

    def run(lanes):
        policy = CallPolicy(concurrency=lanes)
        replies_dir = f"{tmp_path}/replies"
        return call_service(
            spark.range(101_000),
            Service(fake_call),
            policy,
            lambda _: False,
            replies_dir,
        )

    outage_marker.touch()
    with pytest.raises(Py4JJavaError):
        run(lanes=1)
    outage_marker.unlink()
    assert run(lanes=3).filter("body = string(id)").count() == 101_000
    # The call that crashed the worker was made by both task attempts and again after the restart.
    assert Counter(Counter(call_log.read_text().split()).values()) == {1: 100_999, 3: 1}
    assert len(list(tmp_path.glob("replies/**/*.json"))) == 1 + 3


@pytest.mark.parametrize(
    ("policy", "limits", "chain", "expected"),
    [
        (CallPolicy(), {}, None, "bad@0 next@0 other@0 bad@60 bad@120 bad@180"),
        (
            CallPolicy(delay_seconds=0.5, backoff=2),
            {"MAX_WAITING": 1},
            None,
            "bad@0 bad@0.5 bad@1.5 bad@3.5 next@3.5 other@3.5",
        ),
        (
            CallPolicy(retries=1),
            {},
            RequestChain("sheet", "id"),
            "bad@0 other@0 bad@60 next@60",
        ),
        (
            CallPolicy(retries=1),
            {},
            RequestChain("sheet", "id", True),
            "bad@0 other@0 bad@60",
        ),
        (
            CallPolicy(1),
            {"MAX_HELD": 1},
            RequestChain("sheet", "id"),
            "bad@0 bad@60 next@60 other@60",
        ),
    ],
)
def test_retry_delays_follow_policy_while_other_requests_proceed(
    monkeypatch, policy, limits, chain, expected
):
    sleeps, call_log = [], []
    fake_clock = SimpleNamespace(sleep=sleeps.append, monotonic=lambda: sum(sleeps))
    for name, value in {"time": fake_clock, **limits}.items():
        monkeypatch.setattr(calls, name, value)

    def fake_call(request, _attempt):
        call_log.append(f"{request['id']}@{sum(sleeps):g}")
        return Reply(503 if request["id"] == "bad" else 200, None)

    requests = [
        {"id": name, "sheet": name == "other"} for name in ("bad", "next", "other")
    ]
    list(
        calls._PartitionCaller(fake_call, policy, lambda r: r[0] != 200, chain).run(
            enumerate(requests)
        )
    )
    assert call_log == expected.split()


def test_pause_seconds_also_rate_limits_retries():
    policy = CallPolicy(delay_seconds=0.5, backoff=2, pause_seconds=1)
    assert [policy.wait_before(attempt) for attempt in range(1, 5)] == [1, 1, 1, 2]

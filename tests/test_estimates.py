"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from signyard.plans.insights import queries
from tests.support import (
    collect_rows,
    sample_dir,
    read_sample_rows,
    run_reference_sql,
    values,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def test_price_quantiles_are_within_one_percent_rank_error(spark, folder):
    prices = defaultdict(list)
    for row in run_reference_sql("derive_rates", folder):
        if row["minimal_price"] is not None:
            prices[row["upload_id"]].append(row["minimal_price"])
    quantiles_df = queries.approx_price_quantiles(spark, folder)
    actual = values(quantiles_df, *quantiles_df.columns)
    assert actual.keys() == prices.keys()
    for upload_id, (count, *estimates) in actual.items():
        assert count == len(prices[upload_id]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            below_count = sum(price < estimate for price in prices[upload_id])
            equal_count = prices[upload_id].count(estimate)
            assert equal_count and below_count <= math.ceil((quantile + 0.01) * count)
            assert below_count + equal_count >= math.floor((quantile - 0.01) * count)


def test_distinct_counts_are_within_five_percent(spark, folder):
    row_counts = Counter()
    sites = defaultdict(set)
    localities = defaultdict(set)
    for row in read_sample_rows(folder, "site_rows"):
        for period in ("all", f"{row['uploaded_at']:%Y-%m}"):
            row_counts[period] += 1
            if site_id := (row["billboard_id"] or "").strip():
                sites[period].add((row["vendor_id"], site_id))
            if locality := (row["locality"] or "").strip():
                localities[period].add(locality)
    counts_df = queries.approx_inventory_counts(spark, folder)
    assert values(counts_df, *counts_df.columns) == {
        period: (
            count,
            *(
                pytest.approx(len(distinct[period]), 0.05)
                for distinct in (sites, localities)
            ),
        )
        for period, count in row_counts.items()
    }


def test_finds_all_frequent_photos(spark, folder):
    url_lists = (
        row["image_urls"] or "" for row in read_sample_rows(folder, "site_rows")
    )
    url_counts = Counter(
        filter(
            None, (url.strip() for url_list in url_lists for url in url_list.split(","))
        )
    )
    actual = collect_rows(queries.approx_placeholder_photos(spark, folder))
    total = url_counts.total()
    assert sorted(tuple(row.values()) for row in actual) == sorted(
        (url, count, total)
        for url, count in url_counts.items()
        if count * 1000 >= total
    )

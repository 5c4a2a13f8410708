"""Test market summaries on hand-computed cases."""

from signyard.plans.insights import rates
from tests.support import make_df, values


def test_rate_card_counts_all_offers_with_duplicate_rates(spark):
    offers = [
        (" Pune", 100.0),
        ("PUNE", 100.0),
        ("pune", 100.0),
        ("Pune", 500.0),
        (None, 0.0),
    ]
    rows = [
        {"city": city, "base_rate_per_month": rate, "quantity": -3}
        for city, rate in offers
    ]
    rate_card_df = rates.build_rate_card(make_df(spark, "site_inventory", rows)).filter(
        "level <> 'format'"
    )
    assert values(
        rate_card_df, "city", "sites", "faces", "priced", "median_rate", "mean_rate"
    ) == {
        "pune": (4, 4, 4, 100, 200),
        "": (1, 1, 0, None, None),
        None: (5, 5, 4, 100, 200),
    }


def test_outlier_detection_requires_minimum_sample_size_per_format(spark):
    extreme_rates = [0.0, 1.5, 50.0, 20_000.0, 20_001.0]
    offers = [("common", rate) for rate in [1000.0] * 16 + extreme_rates]
    offers += [("rare", rate) for rate in [1000.0] * 15 + extreme_rates]
    sites_df = spark.createDataFrame(
        [(row_id, 1, *offer) for row_id, offer in enumerate(offers)],
        ["row_id", "upload_id", "format_type", "base_rate_per_month"],
    )
    assert values(
        rates.find_rate_outliers(sites_df), "base_rate_per_month", "format_type", "flag"
    ) == {
        0: ("common", "low"),
        1.5: ("common", "low"),
        20_001: ("common", "high"),
    }

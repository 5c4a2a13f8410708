"""The models outperform rule-based baselines on held-out data without label leakage."""

import json
import math
import statistics
from collections import Counter
from pathlib import Path

import pytest

from signyard.plans.learning import queries, training
from signyard.sources.published import Published
from tests.support import append_to_tables, collect_rows, sample_dir, read_sample_rows

SAMPLES = ["sf0.01", "sf0.1"]


def read_published_scores(spark, out_dir):
    return json.loads(
        Path(Published(spark, out_dir).current(), "scores.json").read_text()
    )


def split(rows, label_col):
    labeled_rows = [row for row in rows if row[label_col] is not None]
    return [row for row in labeled_rows if not row["held_out"]], [
        row for row in labeled_rows if row["held_out"]
    ]


@pytest.mark.parametrize("sample", SAMPLES)
def test_header_accuracy(spark, sample, tmp_path):
    rows = collect_rows(
        queries.learn_header_mapping(spark, sample_dir(sample), tmp_path)
    )
    _, test_rows = split(rows, "label")
    accuracy = statistics.mean(
        row["predicted_field"] == row["label"] for row in test_rows
    )
    assert accuracy >= 0.88
    assert read_published_scores(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("sample", SAMPLES)
def test_format_accuracy(spark, sample, tmp_path):
    rows = collect_rows(queries.learn_site_formats(spark, sample_dir(sample), tmp_path))
    train_rows, test_rows = split(rows, "label")
    [(majority_label, _)] = Counter(row["label"] for row in train_rows).most_common(1)
    accuracy = statistics.mean(
        row["predicted_format"] == row["label"] for row in test_rows
    )
    assert (
        accuracy
        >= statistics.mean(row["label"] == majority_label for row in test_rows) + 0.35
    )
    assert {row["predicted_format"] for row in rows} <= {
        row["label"] for row in train_rows
    }
    assert read_published_scores(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("sample", SAMPLES)
def test_rate_error(spark, sample, tmp_path):
    rows = collect_rows(
        queries.learn_monthly_rates(spark, sample_dir(sample), tmp_path)
    )
    train_rows, test_rows = split(rows, "actual_rate")
    median_rate = statistics.median(row["actual_rate"] for row in train_rows)

    def compute_median_log_error(predict):
        return statistics.median(
            abs(math.log(predict(row) / row["actual_rate"])) for row in test_rows
        )

    model_error = compute_median_log_error(lambda row: row["predicted_rate"])
    assert model_error <= compute_median_log_error(lambda _: median_rate) / 2
    assert read_published_scores(spark, tmp_path)["model_error"] == pytest.approx(
        model_error, abs=0.01
    )


@pytest.mark.parametrize(
    ("job", "table", "group", "changed"),
    [
        (
            queries.learn_monthly_rates,
            "site_inventory",
            "sheet_id",
            {"base_rate_per_month": 1e12},
        ),
        (
            queries.learn_site_formats,
            "site_inventory",
            "sheet_id",
            {"format_type": "Clock_Tower"},
        ),
        (
            queries.learn_header_mapping,
            "vendor_files",
            "file_id",
            {"mapping_spec": None},
        ),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, tmp_path, job, table, group, changed
):
    input_dir = sample_dir("sf0.01")
    tables = {
        name: read_sample_rows(input_dir, name)
        for name in ("category_entries", "target_fields")
    }
    tables[table] = [
        row if row[group] % 5 else row | changed
        for row in read_sample_rows(input_dir, table)
    ]
    before, after = (
        [
            row[-1]
            for row in sorted(job(spark, source_dir).collect(), key=lambda row: row[:2])
        ]
        for source_dir in (input_dir, append_to_tables(tmp_path, **tables))
    )
    assert after == (
        pytest.approx(before, rel=1e-9) if isinstance(before[0], float) else before
    )


@pytest.mark.parametrize(
    ("rates", "expected"), [([None], 15000), ([80.0, 80.0], 80), ([80.0], 80)]
)
def test_rate_predictions_with_minimal_training_data(spark, tmp_path, rates, expected):
    rows = [
        {"row_id": n, "sheet_id": 1, "base_rate_per_month": rate}
        for n, rate in enumerate(rates)
    ]
    rows.append(
        {
            "row_id": 9,
            "sheet_id": 5,
            "width_ft": 1e300,
            "height_ft": 1e300,
            "city": "new",
        }
    )
    input_dir = append_to_tables(tmp_path, site_inventory=rows)
    predictions = collect_rows(queries.learn_monthly_rates(spark, input_dir))
    assert [row["predicted_rate"] for row in predictions] == [expected] * len(rows)


def test_all_edge_case_rows_get_a_prediction(spark, awkward_dir):
    rates = collect_rows(queries.learn_monthly_rates(spark, awkward_dir))
    assert all(0 < row["predicted_rate"] < math.inf for row in rates)
    for job in (queries.learn_site_formats, queries.learn_header_mapping):
        assert None not in {row[-1] for row in job(spark, awkward_dir).collect()}


def test_classifier_handles_more_labels_than_per_model_limit(spark):
    num_labels = training.LABELS_PER_MODEL + 1
    examples_df = spark.range(2 * num_labels).selectExpr(
        f"id >= {num_labels} AS held_out",
        f"string(id % {num_labels}) AS label",
        "array('a' || label, 'b' || label, 'shared') AS tokens",
    )
    assert (
        training.classify(examples_df).filter("predicted = label").count()
        == 2 * num_labels
    )

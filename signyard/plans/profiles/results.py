"""Compute batch, site and sheet outcomes from a plan and its finished batches.

Each batch stores its rows and answers as small arrays, so they can be matched without a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.ordered import with_row_number
from signyard.plans.profiles.batches import BATCH
from signyard.plans.profiles.replies import TITLE_EXPR, explode_answers

SKIP_MESSAGE = "Already exists in database"
UNKNOWN_ERROR = "Unknown error"
ERRORS_SHOWN_PER_BATCH = 3

_ERROR_ANSWERS_EXPR = (
    "filter(answers, answer -> answer.status IS DISTINCT FROM 'success')"
)


def get_skipped_ids(flagged_sites: DataFrame) -> DataFrame:
    """Return each sheet's already stored ids, with the first row id and row count for each."""
    return (
        flagged_sites.filter("skipped")
        .groupBy("sheet_id", "billboard_id")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("records"))
    )


def build_run_results(plan: DataFrame, finished_batches: DataFrame) -> DataFrame:
    """Union a run's 'skipped' ids, 'service' answers and 'failed' rows, tagged by ``origin``.

    Rows from failed batches include the failure ``reason`` and their ``input`` for resubmission.
    """
    skipped = with_row_number(
        get_skipped_ids(plan), ["sheet_id"], "first_row_id", "pos"
    ).selectExpr(
        "sheet_id",
        "0L AS batch_num",
        "pos",
        "'skipped' AS origin",
        "billboard_id",
        "'skipped' AS status",
        f"'{SKIP_MESSAGE}' AS message",
    )
    service_results = explode_answers(finished_batches, *BATCH).withColumnRenamed(
        "error", "message"
    )
    inputs_expr = "from_json(payload, 'billboards array<string>').billboards"
    failed = (
        finished_batches.filter("failure IS NOT NULL")
        .selectExpr(
            *BATCH,
            "billboard_ids",
            "failure",
            f"posexplode({inputs_expr}) AS (index, input)",
        )
        .selectExpr(
            *BATCH,
            "index + 1L AS pos",
            "'failed' AS origin",
            "billboard_ids[index] AS billboard_id",
            "'error' AS status",
            "failure AS reason",
            "input",
        )
    )
    return skipped.unionByName(
        service_results.withColumn("origin", F.lit("service")), allowMissingColumns=True
    ).unionByName(failed, allowMissingColumns=True)


def outcomes_per_batch(finished_batches: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each batch's sent, success and error counts and its first error messages.

    Every row of a failed batch counts as an error.
    """
    messages_expr = f"transform({_ERROR_ANSWERS_EXPR}, answer -> coalesce(answer.error, '{UNKNOWN_ERROR}'))"
    return finished_batches.withColumn("messages", F.expr(messages_expr)).selectExpr(
        *BATCH,
        *keep_columns,
        "CAST(size(row_ids) AS BIGINT) AS sent",
        "answers IS NULL AS failed",
        "if(answers IS NULL, 0L, size(answers) - size(messages)) AS successes",
        "CAST(if(answers IS NULL, size(row_ids), size(messages)) AS BIGINT) AS errors",
        f"coalesce(slice(messages, 1, {ERRORS_SHOWN_PER_BATCH}), array()) AS first_errors",
    )


def _explode_sent_rows(finished_batches: DataFrame) -> DataFrame:
    """Return one row per site sent, with the answers matching its id in ``own``.

    ``own`` is null if the batch failed.
    """
    matching_answers = F.expr(
        "filter(answers, answer -> answer.billboard_id <=> billboard_id)"
    )
    return (
        finished_batches.select(
            "*", F.posexplode("billboard_ids").alias("index", "billboard_id")
        )
        .withColumn("row_id", F.expr("row_ids[index]"))
        .withColumn("own", matching_answers)
    )


def outcomes_per_row(finished_batches: DataFrame) -> DataFrame:
    """Return exactly one outcome per row sent. Duplicate ids are matched to answers in order."""
    occurrence_expr = "size(filter(slice(billboard_ids, 1, index), earlier -> earlier <=> billboard_id))"
    missing_reason_expr = "if(answers IS NULL, 'batch failed', 'unanswered')"
    return (
        _explode_sent_rows(finished_batches)
        .withColumn("answer", F.expr(f"get(own, {occurrence_expr})"))
        .selectExpr(
            "row_id",
            *BATCH,
            "index + 1L AS pos",
            "calls AS attempts",
            "billboard_id",
            "if(answer IS NULL, 'error', answer.status) AS status",
            f"if(answer IS NULL, {missing_reason_expr}, answer.error) AS error",
            "answer.profile",
        )
        .selectExpr("*", TITLE_EXPR)
    )


def outcomes_with_skipped(plan: DataFrame, finished_batches: DataFrame) -> DataFrame:
    """Union ``outcomes_per_row`` with a 'skipped' outcome for each row the plan skips."""
    skipped = plan.filter("skipped").selectExpr(
        "row_id", "sheet_id", "billboard_id", "'skipped' AS status"
    )
    return outcomes_per_row(finished_batches).unionByName(
        skipped, allowMissingColumns=True
    )


def get_rows_to_retry(finished_batches: DataFrame) -> DataFrame:
    """Return unsuccessful sent rows with a reason: 'batch_failed', 'unanswered' or 'rejected'."""
    reason_expr = (
        "CASE WHEN own IS NULL THEN 'batch_failed' WHEN size(own) = 0 THEN 'unanswered' "
        "ELSE 'rejected' END"
    )
    return (
        _explode_sent_rows(finished_batches)
        .filter("array_contains(own.status, 'success') IS NOT TRUE")
        .selectExpr(
            "row_id",
            *BATCH,
            f"{reason_expr} AS reason",
            f"if(size(own) > 0, coalesce(get(own, 0).error, '{UNKNOWN_ERROR}'), NULL) AS error",
        )
    )


def summarize_sheets(plan: DataFrame, finished_batches: DataFrame) -> DataFrame:
    """Aggregate run totals per sheet. A sheet with no rows to send counts as fully processed."""
    planned_counts = plan.groupBy("sheet_id").agg(
        F.count("*").alias("total_records"),
        F.count("batch_num").alias("records_to_process"),
        F.max("batch_num").alias("total_batches"),
    )
    outcome_counts = (
        outcomes_per_batch(finished_batches)
        .groupBy("sheet_id")
        .agg(
            F.sum("successes").alias("total_success"),
            F.sum("errors").alias("total_errors"),
        )
    )
    return (
        planned_counts.join(outcome_counts, "sheet_id", "left")
        .fillna(0)
        .selectExpr(
            *planned_counts.columns,
            "if(records_to_process = 0, total_records, records_to_process) AS total_processed",
            "total_success",
            "total_errors",
            "total_records - records_to_process AS total_skipped",
            "nvl(bround(try_divide(100 * total_success, records_to_process), 2), 100D) "
            "AS success_rate",
        )
    )

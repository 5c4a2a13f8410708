"""The state of flow runs and their tasks, from the scheduler's run history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.numbers import floor_percent
from signyard.functions.text import null_as_empty
from signyard.operators.groups import top_n_per_group

BATCH_TASK_PREFIX = "process_batch_task"
# Maps each flag column to the scheduler states that set it.
STATE_FLAGS = {
    "is_running": ["Running", "Pending", "Scheduled"],
    "is_paused": ["Paused"],
    "is_completed": ["Completed"],
    "is_failed": ["Failed", "Crashed", "Cancelled"],
    "is_active": ["Running", "Pending", "Scheduled", "Paused"],
}


def compute_flow_progress(history_df: DataFrame) -> DataFrame:
    """Return the started and completed batch task counts and state flags for each flow run."""
    batch_counts_df = (
        history_df.filter(F.col("name").startswith(BATCH_TASK_PREFIX))
        .groupBy(F.col("parent_run_id").alias("run_id"))
        .agg(
            F.count("*").alias("batches_started"),
            F.count_if(F.col("state_name") == "Completed").alias("batches_completed"),
        )
    )
    flows_df = history_df.filter("parent_run_id IS NULL").select("run_id", "state_name")
    state = null_as_empty("state_name")
    return (
        flows_df.join(batch_counts_df, "run_id", "left")
        .fillna(0)
        .select(
            *batch_counts_df.columns,
            floor_percent(F.col("batches_completed"), F.col("batches_started")).alias(
                "percent"
            ),
            *(state.isin(states).alias(flag) for flag, states in STATE_FLAGS.items()),
        )
    )


def latest_tasks(history_df: DataFrame, count: int = 10) -> DataFrame:
    """Return each flow run's most recently started tasks. Tasks not yet started sort last."""
    order_by = [F.desc_nulls_last("start_time"), "run_id"]
    tasks_df = history_df.filter("parent_run_id IS NOT NULL")
    return top_n_per_group(
        tasks_df, ["parent_run_id"], order_by, count, "recency"
    ).selectExpr(
        "parent_run_id",
        "recency",
        "run_id",
        "name",
        "state_name",
        "start_time",
        "state_name <=> 'Completed' AS is_completed",
    )

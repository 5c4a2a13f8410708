"""Split inventory sheets into batches and build JSON requests for the profile service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.text import comma_list, has_text
from signyard.operators.groups import salted_lookup
from signyard.operators.ordered import running
from signyard.sources.tables import SITE_COLUMNS, SITE_TYPES, require_columns

BATCH_SIZE = 10
BATCH = ["sheet_id", "batch_num"]


def select_profile_input(inventory: DataFrame) -> DataFrame:
    """Select and cast the inventory's key and site columns, raising an error if any is missing."""
    require_columns(
        inventory.columns, ("row_id", "sheet_id", *SITE_COLUMNS), "build profiles"
    )
    dtypes = {"row_id": "bigint", "sheet_id": "bigint", **SITE_TYPES}
    return inventory.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in dtypes.items())
    )


def mark_stored(inventory: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Add ``skipped``: true if the row has an id with an exact match in ``stored``."""
    if stored is None:
        return inventory.withColumn("skipped", F.lit(False))
    stored_ids = stored.filter(has_text("billboard_id")).selectExpr(
        "billboard_id", "true AS skipped"
    )
    return salted_lookup(inventory, stored_ids, ["billboard_id"], ["row_id"]).fillna(
        False, ["skipped"]
    )


def plan_batches(
    inventory: DataFrame, stored: DataFrame | None = None, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``skipped``, and assign ``batch_num`` and ``pos`` to each sheet's other rows in order."""
    if batch_size < 1:
        raise ValueError("A batch holds at least one site")
    with_offsets = running(
        mark_stored(inventory, stored),
        ["sheet_id"],
        F.col("row_id"),
        totals={"sent_before": F.expr("if(skipped, 0, 1)")},
        inclusive=False,
    )
    batch_columns = {
        "batch_num": F.expr(f"if(skipped, NULL, sent_before DIV {batch_size} + 1)"),
        "pos": F.expr(f"if(skipped, NULL, sent_before % {batch_size} + 1)"),
    }
    return with_offsets.withColumns(batch_columns).drop("sent_before")


def collect_batch_members(plan: DataFrame) -> DataFrame:
    """Return one row per planned batch with its ordered ``row_ids`` and ``billboard_ids``."""
    rows = F.sort_array(F.collect_list(F.struct("pos", "row_id", "billboard_id")))
    id_columns = rows["row_id"].alias("row_ids"), rows["billboard_id"].alias(
        "billboard_ids"
    )
    return plan.filter("NOT skipped").groupBy(*BATCH).agg(*id_columns)


def to_requests(plan: DataFrame, id_prefix: str = "") -> DataFrame:
    """Return one row per planned batch with its ordered ids, image URLs and JSON ``payload``.

    ``batch_id`` is stable across retries, so the service can use it as an idempotency key.
    """
    site_fields = (
        comma_list(c).alias(c) if c == "image_urls" else c for c in SITE_COLUMNS
    )
    row = F.struct("pos", "row_id", F.struct(*site_fields).alias("site"))
    batches = (
        plan.filter("NOT skipped")
        .groupBy(*BATCH)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .withColumn("batch_id", F.concat(F.lit(id_prefix), F.concat_ws("-", *BATCH)))
    )
    request = F.struct("batch_id", F.col("rows.site").alias("billboards"))
    return batches.select(
        *BATCH,
        "batch_id",
        F.col("rows.row_id").alias("row_ids"),
        F.col("rows.site.billboard_id").alias("billboard_ids"),
        F.flatten("rows.site.image_urls").alias("image_urls"),
        F.to_json(request, {"ignoreNullFields": "false"}).alias("payload"),
    )

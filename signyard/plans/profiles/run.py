"""Resumable profile job: plan batches, call the service, store profiles and write a report.

One Spark job sends all batches. As each reply arrives, its task stores the successful results, logs
the sheet's progress and saves the reply. The checkpoint holds those replies and the plan, including
skip decisions and batch numbers. A restart uses only the checkpoint, so it neither resends finished
batches nor skips sites that were added to the store after planning.
"""

import logging
import time
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.operators.calls import CallPolicy, RequestChain, Service
from signyard.operators.groups import salted_lookup
from signyard.plans.profiles.batches import (
    BATCH,
    BATCH_SIZE,
    plan_batches,
    select_profile_input,
    to_requests,
)
from signyard.plans.profiles.live import BatchWriter, finalize_inbox
from signyard.plans.profiles.log import RunLog
from signyard.plans.profiles.reports import Report, read_report, write_report
from signyard.plans.profiles.services import PROFILE_POLICY, send_batches
from signyard.plans.profiles.store import ProfileStore
from signyard.sources.folders import Folder
from signyard.sources.published import Published
from signyard.sources.tables import SITE_SCHEMA
from signyard.sources.workspace import scratch_scope

PLAN_SCHEMA = f"row_id bigint, sheet_id bigint, {SITE_SCHEMA}, skipped boolean, batch_num bigint, pos bigint"
_SETTINGS_FILE = "settings.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a profile run.

    ``phases`` splits every sheet into equal parts, and the run can be stopped after any of them.
    With ``in_order``, a batch is sent only after the sheet's previous batch is stored, so only
    different sheets run in parallel. Disable it to distribute one large sheet across all tasks.
    """

    skip_existing: bool = True
    batch_size: int = BATCH_SIZE
    in_order: bool = True
    phases: int = 1
    input_name: str = "inventory"

    def __post_init__(self) -> None:
        if min(self.batch_size, self.phases) < 1:
            raise ValueError(f"Impossible run options: {self}")


class ProfileRun:
    """A started run whose report is not yet written. Create one with ``start`` or ``resume``."""

    def __init__(self, checkpoint: Published, version_dir: str, resumed: bool):
        self._checkpoint = checkpoint
        self._settings = Folder(checkpoint.spark, version_dir).read_json(_SETTINGS_FILE)
        self._replies_dir = f"{version_dir}/replies"
        self._finished = Published(checkpoint.spark, f"{version_dir}/finished")
        self.log = RunLog(checkpoint.spark, self._settings["log"])
        self.plan = checkpoint.spark.read.schema(PLAN_SCHEMA).parquet(
            f"{version_dir}/plan"
        )
        self.resumed = resumed

    @classmethod
    def start(
        cls,
        inventory: DataFrame,
        existing_sites: DataFrame,
        checkpoint_dir: str,
        options: RunOptions = RunOptions(),
        log_dir: str | None = None,
    ) -> Self:
        """Plan a new run against the store's current state, replacing any unfinished run.

        Progress is logged to ``log_dir``, which defaults to ``<checkpoint_dir>/log``.
        """
        spark = inventory.sparkSession
        sites = select_profile_input(inventory)
        plan = plan_batches(
            sites, existing_sites if options.skip_existing else None, options.batch_size
        )
        settings = {**vars(options), "input": _fingerprint(sites)}
        settings |= {"run_id": uuid.uuid4().hex, "started": time.time()}
        settings["log"] = RunLog.begin(spark, log_dir or f"{checkpoint_dir}/log").folder
        checkpoint = Published(spark, checkpoint_dir)
        with checkpoint.replacement() as version_dir:
            plan.write.parquet(f"{version_dir}/plan")
            Folder(checkpoint.spark, version_dir).write_json(_SETTINGS_FILE, settings)
        return cls(checkpoint, version_dir, resumed=False)

    @classmethod
    def resume(cls, spark: SparkSession, checkpoint_dir: str) -> Self | None:
        """Load the unfinished run from a checkpoint, or return None if there is none."""
        checkpoint = Published(spark, checkpoint_dir)
        version_dir = checkpoint.current()
        return cls(checkpoint, version_dir, resumed=True) if version_dir else None

    @classmethod
    def resume_or_start(
        cls,
        inventory: DataFrame,
        existing_sites: DataFrame,
        checkpoint_dir: str,
        options: RunOptions,
        log_dir: str | None = None,
    ) -> Self:
        """Resume the checkpointed run, or start a new one if there is none.

        To resume, the input, ``skip_existing`` and ``batch_size`` must match the checkpoint.
        """
        run = cls.resume(inventory.sparkSession, checkpoint_dir)
        if run is None:
            return cls.start(
                inventory, existing_sites, checkpoint_dir, options, log_dir
            )
        requested = {
            name: getattr(options, name) for name in ("skip_existing", "batch_size")
        }
        requested["input"] = list(_fingerprint(select_profile_input(inventory)))
        if mismatched := [
            name for name in requested if requested[name] != run._settings[name]
        ]:
            raise ValueError(
                f"The stopped run in {checkpoint_dir} differs in {', '.join(mismatched)}"
            )
        return run

    def finished_batches(self) -> DataFrame:
        """Return all batches, successful or failed. Raises if any are still unsent."""
        if self._finished.current() is None:
            raise RuntimeError("The run still has batches to send")
        return self._finished.read()

    def send(
        self,
        service: Service,
        store: ProfileStore,
        policy: CallPolicy = PROFILE_POLICY,
        stop_after_phase: int | None = None,
        as_of: datetime | None = None,
    ) -> None:
        """Send pending batches. Phase k of n ends at k / n of a sheet's batches, rounded down."""
        run_id = self._settings["run_id"]
        phases = self._settings["phases"]
        target_phase = phases if stop_after_phase is None else stop_after_phase
        log.info("Run %s prints its progress to %s", run_id, self.log.folder)
        requests = to_requests(self.plan, id_prefix=f"{run_id}-")
        requests_with_totals = salted_lookup(
            requests, self._sheets(), BATCH[:1], BATCH[1:], keys_like=self.plan
        )
        with scratch_scope():
            finished_batches = send_batches(
                requests_with_totals.filter(
                    f"batch_num * {phases} <= total_batches * {target_phase}"
                ),
                service,
                policy,
                self._replies_dir,
                RequestChain(*BATCH) if self._settings["in_order"] else None,
                BatchWriter(
                    store, as_of, self.log.printer(run_id, self._settings["batch_size"])
                ),
                label="restart" if self.resumed else "start",
            )
            if target_phase >= phases:
                flagged_batches = finished_batches.withColumn(
                    "after_restart", F.col("label") == "restart"
                )
                finalize_inbox(store, self._finished.replace(flagged_batches), as_of)

    def _sheets(self) -> DataFrame:
        """Return the ``to_send`` row count and ``total_batches`` for each sheet."""
        total_batches = F.zeroifnull(F.max("batch_num")).alias("total_batches")
        return self.plan.groupBy("sheet_id").agg(
            F.count("pos").alias("to_send"), total_batches
        )

    def finish(self, report_dir: str) -> Report:
        """Write the report, log completion and clear the checkpoint once all batches are sent."""
        run_metadata = {
            "timestamp": datetime.now(UTC),
            "flow_run_id": self._settings["run_id"],
            "input_file": self._settings["input_name"],
            "batch_size": self._settings["batch_size"],
            "execution_time_seconds": round(time.time() - self._settings["started"], 2),
            "resumed_from_checkpoint": self.resumed,
            "skip_existing_enabled": self._settings["skip_existing"],
        }
        report_path = write_report(
            self.plan, self.finished_batches(), run_metadata, report_dir
        )
        self.log.announce(self._sheets(), report_path)
        self._checkpoint.clear()
        return read_report(self._checkpoint.spark, report_dir)


def _fingerprint(sites: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum of the rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
    row_count, checksum = sites.agg(F.count("*"), F.sum(row_hash)).first()
    return row_count, str(checksum)


def run_profiles(
    inventory: DataFrame,
    service: Service,
    store: ProfileStore,
    report_dir: str,
    checkpoint_dir: str,
    options: RunOptions = RunOptions(),
    policy: CallPolicy = PROFILE_POLICY,
    resume: bool = False,
    skip: DataFrame | None = None,
    log_dir: str | None = None,
) -> Report:
    """Run the job to completion. With ``resume``, continue an interrupted run of the same input.

    Sites whose id is in ``skip`` are skipped. It defaults to the sites currently in the store.
    """
    create_run = ProfileRun.resume_or_start if resume else ProfileRun.start
    existing_sites = store.profiles.read() if skip is None else skip
    run = create_run(inventory, existing_sites, checkpoint_dir, options, log_dir)
    run.send(service, store, policy)
    return run.finish(report_dir)

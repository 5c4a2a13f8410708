"""Per-sheet logging for profile runs, in the format that the monitoring jobs parse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.operators.calls import Request
from signyard.plans.profiles.replies import SiteResult
from signyard.plans.profiles.results import ERRORS_SHOWN_PER_BATCH, UNKNOWN_ERROR
from signyard.plans.runs.progress import MARKERS_BY_KIND
from signyard.sources.folders import Folder
from signyard.sources.published import Published
from signyard.sources.spool import SpoolWriter, read_spool
from signyard.sources.tables import SCHEMAS

# Line numbers are derived from the batch number and event offset, so a batch resent after a crash
# supersedes its earlier lines and is never double-counted.
LINES_PER_BATCH = 100
_OPENING = 0
_STARTING = 1
_ANSWERED = 90
_STORED = 99


class RunLog:
    """The log of a single run. Each line's ``run_id`` is the id of the sheet it refers to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def begin(cls, spark: SparkSession, log_dir: str) -> "RunLog":
        """Create an empty log, replacing the previous run's."""
        with Published(spark, log_dir).replacement() as folder:
            return cls(spark, folder)

    @classmethod
    def latest(cls, spark: SparkSession, log_dir: str) -> "RunLog":
        """Return the log of the most recently started run, which may still be in progress."""
        folder = Published(spark, log_dir).current()
        if folder is None:
            raise FileNotFoundError(f"No run has printed to {log_dir}")
        return cls(spark, folder)

    def lines(self) -> DataFrame:
        """Return the deduplicated lines logged so far as a ``log_lines`` table."""
        raw_lines = read_spool(self.spark, self.folder, SCHEMAS["log_lines"])
        latest_lines = raw_lines.groupBy("run_id", "line_no").agg(
            F.max(F.struct("ts", "line")).alias("last")
        )
        return latest_lines.select("run_id", "line_no", "last.*")

    def printer(self, run_name: str, batch_size: int) -> "BatchPrinter":
        """Create the log writer used by the tasks that call the service."""
        return BatchPrinter(Folder(self.spark, self.folder).uri(), run_name, batch_size)

    def announce(self, sheets: DataFrame, report_path: str) -> None:
        """Log completion and the report path for each ``sheet_id``, after its ``total_batches``."""
        line = f"{MARKERS_BY_KIND['complete']} output_file: {_sanitize_log_text(report_path)}"
        sheets.select(
            F.col("sheet_id").alias("run_id"),
            ((F.col("total_batches") + 1) * LINES_PER_BATCH).alias("line_no"),
            F.lit(datetime.now(UTC).isoformat()).alias("ts"),
            F.lit(line).alias("line"),
        ).write.mode("append").json(self.folder)


class BatchPrinter:
    """Logs batch events as they occur. Requests must include ``to_send`` and ``total_batches``."""

    def __init__(self, folder_uri: str, run_name: str, batch_size: int):
        self._out = SpoolWriter(folder_uri)
        self._run_name = run_name
        self._batch_size = batch_size

    def starting(self, batch: Request) -> None:
        if batch["batch_num"] == 1:
            self._print(batch, _OPENING, f"FLOW_RUN_ID >>> {self._run_name}")
        self._print(
            batch,
            _STARTING,
            self._progress(batch, batch["batch_num"] - 1, "processing"),
        )

    def failed(self, batch: Request, attempt: int, reason: str) -> None:
        line = f"ERROR >>> Call {attempt} for batch {batch['batch_num']}: {_sanitize_log_text(reason)}"
        self._print(batch, min(_STARTING + attempt, _ANSWERED - 1), line)

    def answered(self, batch: Request, results: list[SiteResult]) -> None:
        errors = [
            result.error or UNKNOWN_ERROR for result in results if not result.is_success
        ]
        counts = f"success: {len(results) - len(errors)} | errors: {len(errors)}"
        summary_line = (
            f"{MARKERS_BY_KIND['batch']} Batch {batch['batch_num']} complete | {counts}"
        )
        error_lines = (
            f"ERROR >>> {_sanitize_log_text(error)}"
            for error in errors[:ERRORS_SHOWN_PER_BATCH]
        )
        self._print(batch, _ANSWERED, summary_line, *error_lines)

    def stored(self, batch: Request) -> None:
        self._print(
            batch, _STORED, self._progress(batch, batch["batch_num"], "completed")
        )

    def _progress(self, batch: Request, batches_done: int, status: str) -> str:
        processed = min(batches_done * self._batch_size, batch["to_send"])
        return (
            f"{MARKERS_BY_KIND['progress']} Batch {batch['batch_num']}/{batch['total_batches']} | "
            f"processed: {processed} | remaining: {batch['to_send'] - processed} | status: {status}"
        )

    def _print(self, batch: Request, event_offset: int, *lines: str) -> None:
        metadata = {"run_id": batch["sheet_id"], "ts": datetime.now(UTC).isoformat()}
        numbered = enumerate(lines, batch["batch_num"] * LINES_PER_BATCH + event_offset)
        self._out.append(
            *(
                {**metadata, "line_no": line_no, "line": line}
                for line_no, line in numbered
            )
        )


def _sanitize_log_text(text: str) -> str:
    """Collapse untrusted text to one line and escape log markers to prevent log injection."""
    return " ".join(text.replace(">>", "> >").splitlines())

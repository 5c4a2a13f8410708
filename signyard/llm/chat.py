r"""Format conversations as training windows with a token budget and a loss mask.

Each turn is rendered as ``### role:``, a newline, its text, ``</turn>`` and a newline. In roles
and texts, a backslash is escaped as ``\b``, ``###`` as ``\h`` and ``</turn>`` as ``\e``. The
escaping is reversible and prevents content from injecting turn delimiters.

Windows are assigned from prefix sums alone: each turn is bucketed by its end offset in tokens.
This needs no sequential scan, so a very long conversation parallelizes like many short ones.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signyard.llm import bpe
from signyard.llm.batches import sanitize_text
from signyard.llm.joins import skew_safe_join
from signyard.operators.ordered import running
from signyard.sources.workspace import materialize

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"
TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = TEXT_ESCAPES | {"\n": r"\n"}
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history_tokens: int = 512,
    history_turns: int = 4,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Each turn appears as a new turn in exactly one window, and ``first_turn`` is the 1-based index
    of a window's first new turn. New turns are preceded by ``n_context`` context turns: the leading
    system turn, if any, and as many recent turns as both history limits and the budget allow.
    ``loss_spans`` locates the text of the new assistant turns in 0-based code points, so no target
    is trained on twice.

    Turns are never truncated. A turn that does not fit alongside the system turn gets its own
    window, flagged ``over_budget``. Null roles and texts are treated as empty, and rows with a null
    ``conv_id`` form one conversation. Null turn numbers sort last. Rows with the same turn number,
    including duplicates, are ordered by role and text. Other columns are ignored, and empty input
    returns an empty result.
    """
    if budget < 1 or min(history_tokens, history_turns) < 0:
        raise ValueError(
            "The budget must be positive, and the history limits not negative"
        )
    rendered = materialize(_render_turns(turns, tokenizer))
    first_turns = rendered.groupBy("conv").agg(F.min("place").alias("place"))
    system_turns = rendered.where("role = 'system'").join(
        first_turns, ["conv", "place"]
    )
    system_turns = materialize(
        system_turns.selectExpr("conv", "piece AS system", "tokens AS system_tokens")
    )
    turn_offsets = materialize(
        _with_turn_offsets(rendered, system_turns.drop("system"))
    )

    windows = _compute_window_bounds(turn_offsets, budget, history_tokens)
    turn_range = F.sequence(
        F.greatest(F.col("first_turn") - history_turns, F.lit(1)), "last_turn"
    )
    window_turns = (
        windows.withColumn("number", F.explode(turn_range))
        .join(turn_offsets, ["conv", "number"])
        .where("number >= first_turn OR start >= history_start AND NOT is_system")
        .select("place", "first_turn", "number")
        .join(rendered, "place")
    )
    is_new = F.col("number") >= F.col("first_turn")
    target_length = F.when(
        is_new & (F.col("role") == "assistant"), F.col("chars")
    ).alias("target")
    grouped_turns = window_turns.groupBy("conv", "first_turn").agg(
        F.sort_array(F.collect_list(F.struct("number", "piece", target_length))).alias(
            "turns"
        ),
        F.count_if(~is_new).alias("n_history"),
        F.sum("tokens").alias("tokens"),
    )
    return _assemble_windows(
        skew_safe_join(grouped_turns, system_turns, "conv", ["first_turn"]), budget
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` and the ``targets`` in its loss spans."""

    def parse_turn(segment: Column) -> Column:
        header = F.substring_index(segment, ROLE_END, 1)
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        text = F.substr(segment, F.length(header) + len(ROLE_END) + 1)
        return F.struct(
            _unescape(role, ROLE_ESCAPES).alias("role"), _unescape(text).alias("text")
        )

    def extract_target(span: Column) -> Column:
        return _unescape(F.substr("text", span["start"] + 1, span["length"]))

    segments = F.split("text", TURN_END)
    new_turns = F.filter(
        segments, lambda segment, i: (i >= F.col("n_context")) & (segment != "")
    )
    return windows.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def audit(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and targets in the windows.

    Use these to verify that formatting dropped and duplicated nothing. Digests are order-dependent,
    so a conversation's windows stream through a single task, one batch in memory at a time.
    """
    transcript_expr = (
        "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    )
    parsed = parse_windows(windows).selectExpr(
        "conv_id",
        "first_turn",
        "size(turns) AS n_turns",
        f"{transcript_expr} AS transcript",
        "array_join(targets, '') AS targets",
        "length(text) AS chars",
    )
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            _audit_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(results, 4096):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    ordered = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return ordered.mapInArrow(audit_partition, schema)


def _audit_conversation(conv_id: int | None, windows: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    targets_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for n_windows, window in enumerate(windows, 1):
        turns_hash.update(window["transcript"].encode())
        targets_hash.update(window["targets"].encode())
        n_turns += window["n_turns"]
        loss_chars += len(window["targets"])
        formatted_chars += window["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        targets_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _escape(text: Column, escapes: dict[str, str] = TEXT_ESCAPES) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str] = TEXT_ESCAPES) -> Column:
    for raw, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def _render_turns(turns: DataFrame, tokenizer: str | None) -> DataFrame:
    """Render each turn with the template as ``piece``, with a token count and sort key ``place``."""
    sanitized = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    role = _escape(F.col("role"), ROLE_ESCAPES)
    text = _escape(F.col("text"))
    rendered = sanitized.orderBy(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    ).select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conv"),
        F.monotonically_increasing_id().alias("place"),
        "role",
        F.concat(F.lit(TURN_START), role, F.lit(ROLE_END), text, F.lit(TURN_END)).alias(
            "piece"
        ),
        F.length(text).alias("chars"),
    )
    encoded = bpe.encode(rendered, tokenizer, "piece")
    return encoded.withColumn("tokens", F.size("token_ids")).drop("token_ids")


def _with_turn_offsets(rendered: DataFrame, system_turns: DataFrame) -> DataFrame:
    """Compute each turn's ``number`` and ``start``/``end`` token offsets after the system turn."""
    sum_exprs = {"number": F.lit(1), "through": F.col("tokens")}
    running_totals = running(
        rendered.select("conv", "place", "tokens"), ["conv"], F.col("place"), sum_exprs
    )
    return skew_safe_join(running_totals, system_turns, "conv", ["place"]).selectExpr(
        *("conv", "place", "number"),
        "number = 1 AND system_tokens IS NOT NULL AS is_system",
        "coalesce(system_tokens, 0) AS reserved",
        "through - reserved AS end",
        "greatest(end - tokens, 0) AS start",
    )


def _compute_window_bounds(
    turn_offsets: DataFrame, budget: int, history_tokens: int
) -> DataFrame:
    """Compute each window's first and last new turn and the minimum start offset of its history."""
    capacity = F.greatest(budget - F.col("reserved"), F.lit(1))
    history_budget = F.least(F.lit(history_tokens), F.floor(capacity / 2))
    bucket = F.greatest(
        F.ceil((F.col("end") - capacity) / (capacity - history_budget)), F.lit(0)
    )
    bucketed = turn_offsets.withColumns(
        {"room": capacity, "history": history_budget, "stretch": bucket}
    )
    # Only a bucket's first turn can start early enough to overflow it and need its own window.
    last_end = F.max("end").over(Window.partitionBy("conv", "stretch"))
    flagged = bucketed.withColumn("alone", last_end - F.col("start") > F.col("room"))
    return (
        flagged.groupBy("conv", "stretch", "alone")
        .agg(
            F.min("number").alias("first_turn"),
            F.max("number").alias("last_turn"),
            F.expr("greatest(min(start - history), max(end - room)) AS history_start"),
        )
        .drop("stretch", "alone")
    )


def _assemble_windows(grouped_turns: DataFrame, budget: int) -> DataFrame:
    repeats_system = F.col("system").isNotNull() & (F.col("first_turn") > 1)
    system_prefix = F.when(repeats_system, F.col("system")).otherwise("")
    n_tokens = F.col("tokens") + F.when(
        repeats_system, F.col("system_tokens")
    ).otherwise(0)

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(turn["piece"])
        start = end - len(TURN_END) - turn["target"]
        span = F.struct(start.alias("start"), turn["target"].alias("length"))
        spans = F.when(start.isNull(), acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.length(system_prefix).alias("end"), empty_spans.alias("spans"))
    return grouped_turns.select(
        "conv.conv_id",
        "first_turn",
        (F.col("n_history") + repeats_system.cast("long")).alias("n_context"),
        F.concat(system_prefix, F.array_join("turns.piece", "")).alias("text"),
        F.aggregate("turns", initial, accumulate_spans)["spans"].alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
    )

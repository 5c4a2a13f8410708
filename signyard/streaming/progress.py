"""Live counters for profile runs, from log lines that may be late, out of order or duplicated.

To deduplicate lines, the stream tracks seen line numbers as intervals, which merge as gaps are
filled. State therefore grows with the number of runs and gaps, not lines. Each run's line numbers
are split into blocks with separate state, so a very large run is spread across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from signyard.operators.copies import deduplicate_locally
from signyard.plans.runs.progress import (
    GAUGE_PATTERNS,
    TOTAL_PATTERNS,
    get_latest_counters,
    parse_progress_counters,
)
from signyard.sources.keyed import KeyedTable
from signyard.streaming.runner import start_stream

BLOCK_BITS = 16
# Sentinel for missing values, since pandas would cast an integer column with nulls to float.
_UNSET = -1

_BLOCK_KEYS = ("run_id", "block")
_COUNTERS = ("line_no", "ends", *TOTAL_PATTERNS, *GAUGE_PATTERNS)
_READING_POSITION_COLUMNS = tuple(f"{name}_at" for name in GAUGE_PATTERNS)
_BLOCKS_SCHEMA = ", ".join(f"{name} bigint" for name in _BLOCK_KEYS + _COUNTERS)
_STATE_SCHEMA = "seen array<int>, counters array<bigint>"
_INITIAL_COUNTERS = dict.fromkeys(
    _COUNTERS + _READING_POSITION_COLUMNS, _UNSET
) | dict.fromkeys(("ends", *TOTAL_PATTERNS), 0)


class ProgressStream:
    """Upserts the counters for each block of log lines whenever they change."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        self._blocks = KeyedTable(
            spark, f"{out_dir}/counters", _BLOCKS_SCHEMA, _BLOCK_KEYS
        )

    def start(
        self, log_lines: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process a stream of ``log_lines``, tracking non-progress lines too as they fill gaps."""
        keyed_lines = parse_progress_counters(log_lines).selectExpr(
            *("run_id", f"shiftright(line_no, {BLOCK_BITS}) AS block"),
            f"int(pmod(line_no, {1 << BLOCK_BITS})) AS line_no",
            *("kind IS NOT NULL AS tells", "int(kind <=> 'complete') AS ends"),
            *(f"nvl({name}, 0) AS {name}" for name in TOTAL_PATTERNS),
            *(f"nvl({name}, {_UNSET}) AS {name}" for name in GAUGE_PATTERNS),
        )
        blocks = deduplicate_locally(keyed_lines).groupBy(*_BLOCK_KEYS)
        updates = blocks.applyInPandasWithState(
            _update_block_state,
            _BLOCKS_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return start_stream(
            updates, lambda df, _: self._blocks.upsert(df), self.out_dir, interval
        )

    def counters(self) -> DataFrame:
        """Return the latest counters for each run."""
        blocks = self._blocks.read().selectExpr(
            *(
                "run_id",
                f"shiftleft(block, {BLOCK_BITS}) + line_no AS line_no",
                *TOTAL_PATTERNS,
            ),
            *(f"nullif({name}, {_UNSET}) AS {name}" for name in GAUGE_PATTERNS),
            "ends > 0 AS completed",
        )
        return get_latest_counters(blocks)


def _update_block_state(
    key: tuple[int, int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add a block's unseen lines to its counters. ``seen`` holds each interval's start and end."""
    seen, previous = (
        state.get if state.exists else ([], list(_INITIAL_COUNTERS.values()))
    )
    seen = np.array(seen, int)
    counters = dict(zip(_INITIAL_COUNTERS, previous))
    for pdf in arrivals:
        line_numbers, first_indices = np.unique(
            pdf["line_no"].to_numpy(), return_index=True
        )
        is_new = np.searchsorted(seen, line_numbers, "right") % 2 == 0
        # XOR cancels the shared boundary of adjacent intervals, which merges them.
        seen = np.setxor1d(
            seen, np.setxor1d(line_numbers[is_new], line_numbers[is_new] + 1)
        )
        new_indices = first_indices[is_new & pdf["tells"].to_numpy()[first_indices]]
        if len(new_indices):
            _count(
                counters,
                {name: pdf[name].to_numpy()[new_indices] for name in _COUNTERS},
            )
    updated = [int(value) for value in counters.values()]
    state.update((seen.tolist(), updated))
    if updated != list(previous):
        yield pd.DataFrame(
            [[*key, *updated[: len(_COUNTERS)]]], columns=[*_BLOCK_KEYS, *_COUNTERS]
        )


def _count(counters: dict[str, int], lines: dict[str, np.ndarray]) -> None:
    """Update counters from new lines in ascending order. Only a later line overwrites a gauge."""
    counters["line_no"] = max(counters["line_no"], lines["line_no"][-1])
    for name in ("ends", *TOTAL_PATTERNS):
        counters[name] += lines[name].sum()
    for name, position_key in zip(GAUGE_PATTERNS, _READING_POSITION_COLUMNS):
        later_indices = np.flatnonzero(
            (lines[name] != _UNSET) & (lines["line_no"] > counters[position_key])
        )
        if len(later_indices):
            counters[name], counters[position_key] = (
                lines[name][later_indices[-1]],
                lines["line_no"][later_indices[-1]],
            )

"""Pack ordered rows into size-limited batches in parallel, exactly matching a sequential pass.

Each batch boundary depends on all preceding rows, but a group may be too large for one task.
However, a range partition (slice) only needs the fill level of the batch left open before it, and
that only determines which of the slice's first few rows starts a new batch:

1. Each slice computes its end state for every candidate start row.
2. These small state tables are chained to derive each slice's start state.
3. Each slice assigns batch numbers to its rows from that state.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.operators.ordered import SLICE_COLUMN

_END_STATES_SCHEMA = (
    f"{SLICE_COLUMN} int, _group string, total bigint, offsets array<bigint>, opened array<bigint>, "
    "fills array<bigint>"
)
_START_STATE_SCHEMA = (
    f"{SLICE_COLUMN} int, _group string, _first_batch bigint, _first_fill bigint"
)


def pack_in_order(
    sorted_df: DataFrame, keys: Sequence[str], size: str, limit: int
) -> DataFrame:
    """Add a zero-based ``batch_no`` within each group, preserving row order.

    A row is added to the current batch if the total size stays within ``limit``; otherwise it
    starts a new batch. A row that exceeds the limit on its own gets null and does not close the
    current batch. ``sorted_df`` must come from
    :func:`~touchloom.operators.ordered.range_partition_and_sort`, with no shuffle in between.
    """
    if limit < 1:
        raise ValueError("The limit must be positive")
    keyed_df = sorted_df.withColumn("_group", F.to_json(F.struct(*keys)))
    start_states_df = (
        keyed_df.select(SLICE_COLUMN, "_group", size)
        .mapInArrow(
            partial(_tabulate_end_states, size=size, limit=limit), _END_STATES_SCHEMA
        )
        .repartition("_group")
        .sortWithinPartitions("_group", SLICE_COLUMN)
        .mapInArrow(partial(_compute_start_states, limit=limit), _START_STATE_SCHEMA)
    )
    # Only a slice's first group can start in an earlier slice, so each has at most one start state.
    joined_df = keyed_df.join(
        F.broadcast(start_states_df), [SLICE_COLUMN, "_group"], "left"
    )
    passthrough_df = sorted_df.drop(SLICE_COLUMN)
    return joined_df.fillna(0, ["_first_batch", "_first_fill"]).mapInArrow(
        partial(
            _assign_batch_numbers,
            columns=passthrough_df.columns,
            size=size,
            limit=limit,
        ),
        passthrough_df.withColumn("batch_no", F.lit(None).cast("bigint")).schema,
    )


def _iter_groups(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    """Yield the key and a NumPy view of each named column for every contiguous group of rows."""
    runs = pc.run_end_encode(batch["_group"])
    columns = [batch[name].to_numpy() for name in column_names]
    for group, (start, end) in zip(
        runs.values.to_pylist(), pairwise([0, *runs.run_ends.tolist()])
    ):
        yield group, *(column[start:end] for column in columns)


def _to_record_batch(rows: list[dict]) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pylist(rows)
    return batch.set_column(0, SLICE_COLUMN, batch[SLICE_COLUMN].cast(pa.int32()))


def _compute_end_states(sizes: np.ndarray, limit: int) -> dict:
    """Compute the new batch count and final fill level for each possible first batch boundary."""
    offsets = np.append(
        0, np.cumsum(sizes[(sizes > 0) & (sizes <= limit)], dtype=np.int64)
    )
    next_start = np.searchsorted(offsets, offsets + limit, side="right") - 1
    end = len(offsets) - 1
    # Use pointer jumping to find the start of the last batch reached from each row.
    last_start = np.where(next_start < end, next_start, np.arange(end + 1))
    jumps = next_start < end
    while (next_start[last_start] < end).any():
        last_start, jumps = last_start[last_start], np.add(
            jumps, jumps[last_start], dtype=np.int64
        )
    candidate_starts = np.arange(next_start[0] + 1)
    return {
        "total": offsets[end],
        "offsets": offsets[candidate_starts],
        "opened": np.where(candidate_starts < end, jumps[candidate_starts] + 1, 0),
        "fills": offsets[end] - offsets[last_start[candidate_starts]],
    }


def _tabulate_end_states(
    batches: Iterator[pa.RecordBatch], size: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield end states for a slice's first and last groups, the only ones that can span slices."""
    runs = (run for batch in batches for run in _iter_groups(batch, SLICE_COLUMN, size))
    boundary_groups = []
    for _, group_runs in groupby(runs, key=lambda run: run[0]):
        boundary_groups[1:] = [list(group_runs)]
    for group_runs in boundary_groups:
        group, slice_ids, _ = group_runs[0]
        sizes = np.concatenate([sizes for _, _, sizes in group_runs])
        yield _to_record_batch(
            [
                {
                    SLICE_COLUMN: slice_ids[0],
                    "_group": group,
                    **_compute_end_states(sizes, limit),
                }
            ]
        )


def _compute_start_states(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Scan each group's slices in order and yield the start state of all but the first."""
    state_tables = (
        state_table for batch in batches for state_table in batch.to_struct_array()
    )
    for group, group_tables in groupby(
        state_tables, key=lambda state_table: state_table["_group"].as_py()
    ):
        batch_no, fill_level, start_states = 0, 0, []
        for state_table in group_tables:
            slice_key = {
                SLICE_COLUMN: state_table[SLICE_COLUMN].as_py(),
                "_group": group,
            }
            start_states.append(
                {**slice_key, "_first_batch": batch_no, "_first_fill": fill_level}
            )
            new_batch_count, fill_level = _look_up_end_state(
                state_table, fill_level, limit
            )
            batch_no += new_batch_count
        if start_states[1:]:
            yield _to_record_batch(start_states[1:])


def _look_up_end_state(
    state_table: pa.StructScalar, fill_level: int, limit: int
) -> tuple[int, int]:
    """Return a slice's new batch count and final fill level, given its initial ``fill_level``."""
    total_size = state_table["total"].as_py()
    if fill_level + total_size <= limit:
        return 0, fill_level + total_size
    start_idx = (
        np.searchsorted(
            state_table["offsets"].values.to_numpy(), limit - fill_level, side="right"
        )
        - 1
    )
    return (
        state_table["opened"][start_idx].as_py(),
        state_table["fills"][start_idx].as_py(),
    )


def _assign_batch_numbers(
    batches: Iterator[pa.RecordBatch], columns: list[str], size: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Assign a slice's batch numbers from row sizes. Other columns stay in their Arrow buffers."""
    current_group, batch_no, fill_level = None, 0, 0
    for batch in batches:
        batch_numbers = []
        runs = _iter_groups(batch, size, "_first_batch", "_first_fill")
        for group, sizes, first_batch, first_fill in runs:
            if group != current_group:
                current_group = group
                batch_no = int(first_batch[0])
                fill_level = int(first_fill[0])
            new_batch_counts, fill_level = _count_opened_batches(
                np.where(sizes <= limit, sizes, 0), fill_level, limit
            )
            batch_numbers.append(batch_no + new_batch_counts)
            batch_no = batch_numbers[-1][-1]
        batch_numbers = pa.array(
            np.concatenate(batch_numbers), mask=batch[size].to_numpy() > limit
        )
        yield batch.select(columns).append_column("batch_no", batch_numbers)


def _count_opened_batches(
    sizes: np.ndarray, fill_level: int, limit: int
) -> tuple[np.ndarray, int]:
    """Return the running count of new batches at each row, and the final fill level.

    Iterates once per batch rather than once per row.
    """
    offsets = np.cumsum(np.append(fill_level, sizes), dtype=np.int64)
    start_flags = np.zeros(len(sizes), np.int64)
    batch_start = 0
    while (row_idx := offsets.searchsorted(batch_start + limit, "right") - 1) < len(
        sizes
    ):
        start_flags[row_idx], batch_start = 1, offsets[row_idx]
    return np.cumsum(start_flags), offsets[-1] - batch_start

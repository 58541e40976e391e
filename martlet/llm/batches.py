"""Helpers for Arrow functions over partitions that are sorted by a key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by their first ``keys`` columns.

    Each table holds all groups that end in one batch, so small groups do not
    cost a call each; a group that spans batches is held until it ends.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = group_starts(table, keys)
        if held and _key(held[-1], -1, keys) != _key(table, 0, keys):
            cut = int(starts[-1])
            yield pa.concat_tables([*held, table.slice(0, cut)])
            held = [table.slice(cut)]
        elif len(starts) > 1:
            cut = int(starts[-1])
            yield pa.concat_tables([*held, table.slice(0, cut)])
            held = [table.slice(cut)]
        else:
            held.append(table)
    if held:
        yield pa.concat_tables(held)


def _key(table: pa.Table, row: int, keys: int) -> tuple:
    at = row % table.num_rows
    return tuple(table.column(i)[at].as_py() for i in range(keys))


def group_starts(table: pa.Table, keys: int) -> np.ndarray:
    """First row of each run of equal values in the first ``keys`` integer columns."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for i in range(keys):
        column = table.column(i).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)

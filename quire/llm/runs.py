"""Arrow batches of rows sorted by a key, cut where the key changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield the rows in tables that hold all rows of each of their keys (integers)."""
    rest = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        other = np.flatnonzero(keys != keys[-1])
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last-plus-one row of each run of equal keys."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    return zip([0, *edges.tolist()], [*edges.tolist(), len(keys)], strict=True)

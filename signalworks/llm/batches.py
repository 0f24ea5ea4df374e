"""Whole groups from sorted batches, for tasks that compare the rows of a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_keys(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut batches that are sorted by ``key`` anew, so that no key's rows are in two of them."""
    held: list[pd.DataFrame] = []  # the rows of the last key seen, which may go on
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        if held and held[0][key].iloc[0] == keys[-1]:
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if held or cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def key_ranges(keys: np.ndarray) -> list[tuple[int, int]]:
    """Where the rows of each key begin and end, for keys with more than one row."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], keys.size]
    more = ends - starts > 1
    return list(zip(starts[more].tolist(), ends[more].tolist()))

"""Cut sequences into runs of windows that share an anchor.

The anchor of a window is its n-gram with the smallest hash, the leftmost on
ties, so equal windows have equal anchors wherever they stand. Neighbouring
windows with the same anchor form a run. Two equal windows are therefore
always found by comparing only runs with equal anchor hashes, at a fraction
of the rows that single windows would take.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lottomart.llm.text import gram_hashes, owners, span_hashes


class Runs(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray
    content: np.ndarray


def window_runs(codes: np.ndarray, rows: np.ndarray, window: int, gram: int) -> Runs:
    """Runs of all ``window``-long windows within rows; start and anchor_at are positions in ``codes``."""
    width = window - gram + 1
    total = len(codes) - window + 1
    if total <= 0:
        none = np.empty(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none, none.astype(np.uint64))
    grams = gram_hashes(codes, gram)
    bits = np.uint64(max(20, int(len(grams)).bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:total], least[width - step : width - step + total])
    anchor_at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = owners(rows)
    whole = row[:total] == row[window - 1 :]
    new = np.ones(total, bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (row[1:total] != row[: total - 1]) | ~whole[:-1]
    at = np.flatnonzero(new & whole)
    edges = np.append(np.flatnonzero(new | ~whole), total)
    windows = edges[np.searchsorted(edges, at) + 1] - at
    anchor = anchor_at[at]
    return Runs(row[at], at, windows, grams[anchor], anchor, span_hashes(codes, at, at + windows + window - 1))

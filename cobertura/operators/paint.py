"""Vectorised painter for overlapping runs: per cell, the run of highest rank wins.

Used by the overlay step inside ``mapInPandas``. Within one batch every group
(a grid row of one map) is handled at once:

1. the start and end columns of all runs of a group become cut points, so the
   row splits into elementary segments (at most two per run);
2. runs are painted in ascending rank order onto the segment indices, so the
   last writer -- the highest rank -- holds each segment;
3. neighbouring segments with the same winner (or the same value) are merged.

Work is proportional to the number of segments each run covers, never to the
width of the row in cells, so a border run spanning a whole row costs as much as
the number of cut points inside it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Columns are offset by this much per group so all groups share one sorted axis.
_GROUP_STRIDE = np.int64(1) << np.int64(32)
_COL_OFFSET = np.int64(1) << np.int64(31)


def group_ids(keys: pd.DataFrame) -> np.ndarray:
    """Dense group number per row, in order of first appearance."""
    if keys.shape[1] == 1:
        codes, _ = pd.factorize(keys.iloc[:, 0], sort=False)
        return codes.astype(np.int64)
    return keys.groupby(list(keys.columns), sort=False, dropna=False).ngroup().to_numpy(np.int64)


def paint(gid: np.ndarray, s: np.ndarray, e: np.ndarray, r1: np.ndarray, r2: np.ndarray):
    """Winner per elementary segment.

    Returns (segment group, segment start, segment end, winning run index), only
    for segments some run covers. Runs with equal rank: the later one in input
    order wins, which does not matter when such runs are copies.
    """
    n = len(s)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty
    base = gid.astype(np.int64) * _GROUP_STRIDE + _COL_OFFSET
    gs = base + s.astype(np.int64)
    ge = base + e.astype(np.int64)
    cuts = np.unique(np.concatenate([gs, ge]))
    a = np.searchsorted(cuts, gs)
    b = np.searchsorted(cuts, ge)
    owner = np.full(len(cuts), -1, np.int64)
    order = np.lexsort((np.arange(n), r2, r1))
    for i in order.tolist():
        owner[a[i]:b[i]] = i
    seg = np.flatnonzero(owner[:-1] >= 0)
    seg_group = (cuts[seg] - _COL_OFFSET) // _GROUP_STRIDE
    seg_start = cuts[seg] - seg_group * _GROUP_STRIDE - _COL_OFFSET
    seg_end = cuts[seg + 1] - seg_group * _GROUP_STRIDE - _COL_OFFSET
    return seg_group, seg_start, seg_end, owner[seg]


def merge_segments(group: np.ndarray, start: np.ndarray, end: np.ndarray, label: np.ndarray):
    """Merge consecutive segments of one group that touch and share ``label``.

    Input must be sorted by (group, start) and non-overlapping within a group.
    Returns (first index of each merged run, merged end).
    """
    if len(start) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    brk = np.ones(len(start), bool)
    brk[1:] = (group[1:] != group[:-1]) | (start[1:] != end[:-1]) | (label[1:] != label[:-1])
    first = np.flatnonzero(brk)
    last = np.append(first[1:], len(start)) - 1
    return first, end[last]


def paint_frame(pdf: pd.DataFrame, keys: list[str], keep_rank: bool) -> pd.DataFrame:
    """Paint one pandas batch of runs grouped by ``keys`` (which end with ``row``).

    With ``keep_rank`` the output keeps the winner's rank columns (``r1``, ``r2``)
    so it can be painted again with other batches (a map-side combine); without,
    touching segments of equal value merge and rank is dropped.
    """
    cols = keys + ["col_start", "col_end", "value"] + (["r1", "r2"] if keep_rank else [])
    if len(pdf) == 0:
        return pdf.iloc[0:0][cols]
    gid = group_ids(pdf[keys])
    g, s, e, w = paint(
        gid,
        pdf["col_start"].to_numpy(np.int64),
        pdf["col_end"].to_numpy(np.int64),
        pdf["r1"].to_numpy(np.int64),
        pdf["r2"].to_numpy(np.int64),
    )
    value = pdf["value"].to_numpy()
    label = w if keep_rank else value[w].astype(np.int64)
    first, merged_end = merge_segments(g, s, e, label)
    src = w[first]
    out = pdf[keys].iloc[src].reset_index(drop=True)
    out["col_start"] = s[first].astype(np.int32)
    out["col_end"] = merged_end.astype(np.int32)
    out["value"] = value[src]
    if keep_rank:
        out["r1"] = pdf["r1"].to_numpy()[src]
        out["r2"] = pdf["r2"].to_numpy()[src]
    return out[cols]

"""The turning-point scan, run once per series.

The rule moves a candidate cursor forward and jumps back after every turning point, so it cannot be
written as a window function; it runs as plain Python over one series at a time. A series is short
(bounded by the quarters it spans), and only the level, position and threshold cross to Python.

This module imports nothing from the rest of the package, so the function shipped to the executors
is self-contained.
"""

from __future__ import annotations

import math

import pandas as pd

PEAK, TROUGH = 1, 2


def scan(levels: list[float], theta: float | None) -> tuple[list[int], list[int]]:
    """Peaks (lows of the level) and troughs (highs), as positions, in order.

    State: sign ``s`` (+1 seeking a peak, -1 seeking a trough), candidate ``c``, look-ahead ``d``,
    and whether the candidate is confirmed. The first matching rule applies at each step:

    0. ``c + d >= N``: stop, discarding the candidate even if confirmed.
    1. ``s*y[c] > s*y[c+d]``: the candidate is beaten, slide it one row; ``d`` and the
       confirmation are kept.
    2. confirmed: emit ``c``, flip ``s``, move to ``c + 1`` with ``d = 1``.
    3. otherwise: confirmed when ``s*y[c] + theta <= s*y[c+d]``; look one row further.

    Comparisons use the raw doubles exactly as written.
    """
    n = len(levels)
    peaks: list[int] = []
    troughs: list[int] = []
    if theta is None or (isinstance(theta, float) and math.isnan(theta)):
        return peaks, troughs
    s, c, d, confirmed = 1.0, 1, 1, False
    y = levels
    while c + d < n:
        if s * y[c] > s * y[c + d]:
            c += 1
        elif confirmed:
            (peaks if s > 0 else troughs).append(c)
            s, c, d, confirmed = -s, c + 1, 1, False
        else:
            confirmed = s * y[c] + theta <= s * y[c + d]
            d += 1
    return peaks, troughs


def realtime_floor(levels: list[float], thetas: list[float | None]) -> list[float | None]:
    """The hard-bounded floor at each position ``t`` as estimated from positions ``0..t`` only.

    ``thetas[t]`` is the threshold of the truncated series. Every peak of a truncated series lies at
    least two rows before its end, so the floor at ``t`` is the tail of the estimate: the last
    peak's level for one peak, else the line through the last peak along the chord slope of the
    last two peaks, capped at the level and raised to 0. No peak gives no floor.
    """
    out: list[float | None] = []
    for t in range(len(levels)):
        th = thetas[t]
        peaks, _ = scan(levels[: t + 1], None if th is None or math.isnan(th) else float(th))
        if not peaks:
            out.append(None)
            continue
        vm = levels[peaks[-1]]
        if len(peaks) == 1:
            f = vm
        else:
            xm, xp = float(peaks[-1]), float(peaks[-2])
            slope = (vm - levels[peaks[-2]]) / (xm - xp)
            f = vm + (float(t) - xm) * slope
        out.append(max(min(f, levels[t]), 0.0))
    return out


def make_realtime(value: str, theta: str, out: str):
    """A grouped-map function adding the real-time floor ``out`` to one series."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="stable").reset_index(drop=True)
        thetas = [None if pd.isna(v) else float(v) for v in pdf[theta].tolist()]
        pdf[out] = pd.array(realtime_floor(pdf[value].astype("float64").tolist(), thetas), dtype="Float64")
        return pdf

    return run


def marks_of_series(levels: pd.Series, thetas: pd.Series) -> pd.Series:
    """A mark for each position of a batch of series, one series per row: ``PEAK``, ``TROUGH`` or 0.

    ``levels`` holds each series' levels in position order; ``thetas`` its threshold (null: no points).
    """
    marked = []
    for y, theta in zip(levels, thetas):
        peaks, troughs = scan([float(v) for v in y], None if pd.isna(theta) else float(theta))
        marks = [0] * len(y)
        for places, mark in ((peaks, PEAK), (troughs, TROUGH)):
            for place in places:
                marks[place] = mark
        marked.append(marks)
    return pd.Series(marked, dtype=object)

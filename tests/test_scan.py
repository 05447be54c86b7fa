"""The turning-point scan on hand-made series."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cyclefloor.operators.scan_kernel import realtime_floor, scan


def test_constant_series_flags_every_inner_row():
    peaks, troughs = scan([5.0] * 8, 0.0)
    assert sorted(peaks + troughs) == list(range(1, 6))
    assert peaks == [1, 3, 5] and troughs == [2, 4]


def test_simple_cycle():
    y = [6.0, 5.0, 4.0, 5.0, 7.0, 8.0, 6.0, 4.0, 3.0, 4.0, 6.0, 7.0]
    peaks, troughs = scan(y, 2.0)
    assert peaks == [2, 8]
    assert troughs == [5]


def test_candidate_slides_to_the_low():
    y = [5.0, 4.0, 3.0, 2.5, 6.0, 7.0, 7.0, 7.0]
    peaks, _ = scan(y, 1.0)
    assert peaks == [3]


def test_beaten_candidate_moves_one_row_and_keeps_its_confirmation():
    # Row 1 is confirmed by row 2, then beaten by row 3: the candidate moves to row 2, not to the
    # new low at row 3, and is emitted there because the confirmation is kept.
    y = [5.0, 4.0, 6.0, 3.0, 7.0, 8.0, 8.0, 8.0]
    peaks, troughs = scan(y, 1.0)
    assert peaks == [2]
    assert troughs == []


def test_no_threshold_no_points():
    assert scan([1.0, 2.0, 3.0], None) == ([], [])
    assert scan([1.0, 2.0, 3.0], float("nan")) == ([], [])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=20, allow_nan=False), min_size=0, max_size=60),
       st.floats(min_value=0, max_value=5))
def test_points_alternate_and_avoid_the_edges(y, theta):
    peaks, troughs = scan(y, theta)
    points = sorted([(p, "p") for p in peaks] + [(t, "t") for t in troughs])
    kinds = [k for _, k in points]
    assert all(kinds[i] != kinds[i + 1] for i in range(len(kinds) - 1))
    if kinds:
        assert kinds[0] == "p"
    n = len(y)
    assert all(1 <= p <= n - 3 for p, _ in points)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=20, allow_nan=False), min_size=3, max_size=40))
def test_realtime_floor_ends_at_tail_of_full_estimate(y):
    theta = [None] + [1.0] * (len(y) - 1)
    rt = realtime_floor(y, theta)
    peaks, _ = scan(y, 1.0)
    if not peaks:
        assert rt[-1] is None
    else:
        assert rt[-1] is not None and 0.0 <= rt[-1] <= max(y[-1], 0.0)

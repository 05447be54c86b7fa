"""The floor query on the quarterly tables against a dense solve per series, and the gap report's
columns against their definitions."""

import math
from collections import defaultdict

import pytest

from test_floor import expected_floor

from cyclefloor.plans import gap, quarterly


def test_repeated_parameter_rows_fail_the_query(spark, odd):
    with pytest.raises(Exception, match="several parameter rows"):
        quarterly.estimate_floor(spark, odd).collect()


@pytest.mark.parametrize("which", ["small", "data_dir"])
def test_estimate_floor_matches_dense_solve(spark, request, which):
    folder = request.getfixturevalue(which)
    if which == "data_dir":
        folder = f"{folder}/sf0.01"
    rows = defaultdict(list)
    for r in quarterly.estimate_floor(spark, folder).collect():
        rows[r.area].append(r)
    assert rows
    for area, rs in rows.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(len(rs)))
        peaks = [r.pos for r in rs if r.urate_peak == 1]
        raw = expected_floor([float(p) for p in peaks], [rs[p].urate for p in peaks], len(rs))
        total = cycles = 0
        for r, f in zip(rs, raw):
            want = None if f is None else max(min(f, r.urate), 0.0)
            if want is None:
                assert r.urate_ceiling is None, (area, r.pos)
            else:
                assert r.urate_ceiling == pytest.approx(want, rel=1e-9, abs=1e-9), (area, r.pos)
            total += r.urate_peak + r.urate_trough
            assert r.urate_epi == total - max(r.urate_peak, r.urate_trough)
            assert r.urate_cepi == cycles
            cycles += r.urate_peak


def test_gap_columns(spark, small):
    report = gap.gap_report(spark, small).collect()
    assert report
    for r in report:
        if r.urate_ceiling is None:
            assert r.urate_gap is None and r.urate_gap_ratio is None
            continue
        assert r.urate_gap == pytest.approx(r.urate - r.urate_ceiling)
        if r.urate_ceiling == 0:
            assert (r.urate_gap_ratio == math.inf) if r.urate > 0 else r.urate_gap_ratio is None
        else:
            assert r.urate_gap_ratio == pytest.approx(r.urate / r.urate_ceiling)
        assert 0.0 <= r.urate_ceiling <= r.urate

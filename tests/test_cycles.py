"""Phases, cycles, pace and peak shifts against plain loops."""

from cyclefloor.operators.cycles import cycle_ids, episode_ids, episode_pace, shift_peaks

PEAK = [0, 1, 0, 0, 0, 1, 0, 1, 0, 0]
TROUGH = [0, 0, 0, 1, 0, 1, 0, 0, 1, 0]
DIFF = [None, -1.0, 0.5, 2.0, -0.5, -1.5, 1.0, -2.0, 3.0, 0.25]


def _frame(spark):
    rows = [("a", p, PEAK[p], TROUGH[p], DIFF[p]) for p in range(len(PEAK))]
    return spark.createDataFrame(rows, "area STRING, pos INT, peak INT, trough INT, d DOUBLE")


def test_episode_and_cycle_numbers(spark):
    df = cycle_ids(episode_ids(_frame(spark)))
    got = {r.pos: (r.epi, r.cepi) for r in df.collect()}
    total = peaks = 0
    for p in range(len(PEAK)):
        total += PEAK[p] + TROUGH[p]
        epi = total - (1 if (PEAK[p] or TROUGH[p]) else 0)
        cepi = peaks
        peaks += PEAK[p]
        assert got[p] == (epi, cepi), p


def test_pace_is_the_phase_mean(spark):
    df = episode_pace(episode_ids(_frame(spark)), "d")
    rows = df.collect()
    by_epi = {}
    for r in rows:
        if r.d is not None:
            by_epi.setdefault(r.epi, []).append(r.d)
    for r in rows:
        vals = by_epi.get(r.epi)
        want = sum(vals) / len(vals) if vals else None
        assert (r.pace is None and want is None) or abs(r.pace - want) < 1e-12


def test_shift_moves_peaks_earlier_and_drops_the_first(spark):
    got = {r.pos: r.peak_lb for r in shift_peaks(_frame(spark), -1).collect()}
    want = PEAK[1:] + [0]
    assert [got[p] for p in range(len(PEAK))] == want
    later = {r.pos: r.peak_lb for r in shift_peaks(_frame(spark), 2).collect()}
    assert [later[p] for p in range(len(PEAK))] == [0, 0] + PEAK[:-2]

"""Independent SQL statements of what some queries return, for DuckDB over the raw tables.

Each statement reads the tables as views named after them and restates a query's result without
sharing any code with it, so tests can compare the two. Values are parsed the same strict way:
trimmed text, ``.`` or null is missing, a decimal number is a level, anything else is invalid;
dates must be real ``yyyy-mm-dd`` dates.
"""

from __future__ import annotations

# Feed rows with a valid date and value: typed, the level also as text for an exact decimal mean.
_CLEAN_ROWS = r"""
typed AS (
  SELECT series_id, date, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v,
         realtime_start, loaded_at
  FROM observations
),
clean AS (
  SELECT series_id,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS obs_date,
         CASE WHEN v <> '.' THEN v END AS num,
         CAST(try_strptime(realtime_start, '%Y-%m-%d') AS DATE) AS rs,
         loaded_at
  FROM typed
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND (v IS NULL OR v = '.' OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
),
catalog AS (
  SELECT series_id, area FROM series_catalog
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY updated_at DESC) = 1
)
"""

_CURRENT = """
current AS (
  SELECT * FROM clean {where}
  QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_date
    ORDER BY rs DESC NULLS LAST, loaded_at DESC, TRY_CAST(num AS DOUBLE) DESC NULLS LAST) = 1
)
"""

# Monthly panel: exact mean of the current values per area and calendar month.
MONTHLY_PANEL_SQL = f"""
WITH {_CLEAN_ROWS}, {_CURRENT.format(where="")}
SELECT k.area, CAST(date_trunc('month', c.obs_date) AS DATE) AS month_start,
       CAST(avg(TRY_CAST(c.num AS DECIMAL(38, 18))) AS DOUBLE) AS urate, count(c.num) AS n_values
FROM current c JOIN catalog k USING (series_id)
WHERE c.num IS NOT NULL
GROUP BY 1, 2
"""

# Quarterly panel from the feed values published on or before {as_of}.
VINTAGE_PANEL_SQL = f"""
WITH {_CLEAN_ROWS}, {_CURRENT.format(where="WHERE rs <= DATE '{as_of}'")}
SELECT k.area,
       CAST(year(c.obs_date) AS VARCHAR) || 'Q' || CAST(quarter(c.obs_date) AS VARCHAR) AS quarter,
       CAST(avg(TRY_CAST(c.num AS DECIMAL(38, 18))) AS DOUBLE) AS urate
FROM current c JOIN catalog k USING (series_id)
WHERE c.num IS NOT NULL
GROUP BY 1, 2
"""

_TREND = f"""
WITH panel AS ({MONTHLY_PANEL_SQL}),
idx AS (SELECT *, year(month_start) * 12 + month(month_start) - 1 AS t FROM panel),
trended AS (
  SELECT a.area, a.month_start, a.urate,
         CASE WHEN count(b.urate) = 13 THEN
           sum(CASE WHEN abs(b.t - a.t) = 6 THEN b.urate / 24 ELSE b.urate / 12 END) END AS trend
  FROM idx a JOIN idx b ON a.area = b.area AND b.t BETWEEN a.t - 6 AND a.t + 6
  GROUP BY 1, 2, 3
),
raw AS (
  SELECT area, month(month_start) AS month, avg(urate - trend) AS m, count(*) AS n_obs
  FROM trended WHERE trend IS NOT NULL GROUP BY 1, 2
),
factors AS (
  SELECT area, month, n_obs,
         CASE WHEN count(*) OVER (PARTITION BY area) = 12 THEN m - avg(m) OVER (PARTITION BY area) END AS factor
  FROM raw
)
"""

# Additive monthly factors per area, recentred to sum to zero.
SEASONAL_FACTORS_SQL = _TREND + """
SELECT area, month, factor, n_obs FROM factors WHERE factor IS NOT NULL
"""

# Monthly panel rows with the centred 2x12 trend and the adjusted rate.
SEASONAL_ADJUST_SQL = _TREND + """
SELECT t.area, t.month_start, t.urate, t.trend, t.urate - f.factor AS urate_sa
FROM trended t LEFT JOIN factors f ON t.area = f.area AND month(t.month_start) = f.month
"""

def vintage_panel_sql(as_of: str) -> str:
    """The vintage panel statement for one as-of date (ISO)."""
    return VINTAGE_PANEL_SQL.replace("{as_of}", as_of)


# Current value per series and date: latest realtime_start, then latest loaded_at.
CURRENT_OBSERVATIONS_SQL = r"""
SELECT series_id, date, value, realtime_start, realtime_end, loaded_at FROM (
  SELECT series_id, date, regexp_replace(value, '^\s+|\s+$', '', 'g') AS value,
         realtime_start, realtime_end, loaded_at
  FROM observations
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
)
QUALIFY row_number() OVER (
  PARTITION BY series_id, date
  ORDER BY realtime_start DESC, loaded_at DESC, value DESC NULLS LAST, realtime_end DESC NULLS LAST) = 1
"""

# Current catalog entry per series: the latest updated_at.
CURRENT_CATALOG_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM series_catalog)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY updated_at DESC) = 1
"""

# Every fetch with the first reason it cannot be used (null when usable), its array length and
# how many elements carry the missing sentinel.
VALIDATE_PAYLOADS_SQL = """
WITH typed AS (
  SELECT fetch_id, series_id, status, payload,
         payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_object
  FROM series_payloads
),
arrays AS (
  SELECT *, CASE WHEN is_object AND json_type(payload, '$.observations') = 'ARRAY'
                 THEN CAST(json_extract(payload, '$.observations') AS JSON[]) END AS arr
  FROM typed
)
SELECT fetch_id, series_id, status,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN payload IS NULL THEN 'no_body'
            WHEN NOT is_object THEN 'bad_json'
            WHEN arr IS NULL THEN 'no_observations'
            WHEN len(arr) = 0 THEN 'empty' END AS reason,
       CAST(len(arr) AS INTEGER) AS n_obs,
       CAST(CASE WHEN arr IS NOT NULL THEN
         len(list_filter(arr, lambda e: json_extract_string(e, '$.value') = '.')) END AS INTEGER) AS n_missing
FROM arrays
"""

_PARSED = f"""
checked AS ({VALIDATE_PAYLOADS_SQL}),
usable AS (
  SELECT p.fetch_id, p.series_id, p.fetched_at, CAST(json_extract(p.payload, '$.observations') AS JSON[]) AS arr
  FROM series_payloads p JOIN checked c USING (fetch_id) WHERE c.reason IS NULL
),
parsed AS (
  SELECT fetch_id, series_id, fetched_at, CAST(i - 1 AS INTEGER) AS seq,
         json_extract_string(arr[i], '$.date') AS date,
         json_extract_string(arr[i], '$.value') AS value,
         json_extract_string(arr[i], '$.realtime_start') AS realtime_start,
         json_extract_string(arr[i], '$.realtime_end') AS realtime_end
  FROM usable, LATERAL (SELECT unnest(generate_series(1, len(arr))) AS i)
)
"""

# One row per element of the observations array of every usable fetch.
PARSE_OBSERVATIONS_SQL = f"WITH {_PARSED} SELECT * FROM parsed"

# Per series with a usable fetch: the latest one (ties: larger fetch id) and its number of fetches.
LATEST_PAYLOAD_SQL = f"""
WITH checked AS ({VALIDATE_PAYLOADS_SQL}),
fetches AS (SELECT p.series_id, p.fetch_id, p.fetched_at, c.reason FROM series_payloads p JOIN checked c USING (fetch_id))
SELECT series_id, fetch_id, fetched_at, n_fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS n_fetches FROM fetches
) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

# Quarterly panel: current feed values and the values of each series' latest usable fetch, pooled
# per area, exact mean per area and quarter.
BUILD_PANEL_SQL = rf"""
WITH {_PARSED},
latest AS (
  SELECT fetch_id FROM parsed
  QUALIFY dense_rank() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
payload_rows AS (
  SELECT series_id, date, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v
  FROM parsed WHERE fetch_id IN (SELECT fetch_id FROM latest)
),
{_CLEAN_ROWS}, {_CURRENT.format(where="")},
payload_clean AS (
  SELECT series_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS obs_date,
         CASE WHEN v <> '.' THEN v END AS num
  FROM payload_rows
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND (v IS NULL OR v = '.' OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
),
pooled AS (
  SELECT series_id, obs_date, num FROM current
  UNION ALL
  SELECT series_id, obs_date, num FROM payload_clean
)
SELECT k.area,
       CAST(year(c.obs_date) AS VARCHAR) || 'Q' || CAST(quarter(c.obs_date) AS VARCHAR) AS quarter,
       CAST(avg(TRY_CAST(c.num AS DECIMAL(38, 18))) AS DOUBLE) AS urate
FROM pooled c JOIN catalog k USING (series_id)
WHERE c.num IS NOT NULL
GROUP BY 1, 2
"""

# The urate series of every area: real levels, exact repeated rows once, numbered by quarter.
_URATE_SERIES = """
base AS (SELECT DISTINCT * FROM quarterly_measures),
series AS (
  SELECT area, upper(trim(quarter)) AS quarter, urate,
         CAST(row_number() OVER (PARTITION BY area ORDER BY upper(trim(quarter))) - 1 AS INTEGER) AS pos
  FROM base WHERE urate IS NOT NULL AND NOT isnan(urate)
),
threshold AS (
  SELECT s.area, count(*) AS n, any_value(p.x_multiplier_choice) AS multiplier,
         CASE WHEN count(*) >= 2 THEN any_value(p.x_multiplier_choice) * stddev_samp(s.urate) END AS theta
  FROM series s JOIN area_parameters p USING (area) GROUP BY s.area
)
"""

# Per area: length, multiplier, threshold and the threshold rounded half to even to 2 places.
SERIES_THRESHOLD_SQL = f"""
WITH {_URATE_SERIES}
SELECT area, n, multiplier, theta, round_even(theta, 2) AS theta_2dp FROM threshold
"""

# The turning-point scan as a recursive statement: one state (sign, candidate, look-ahead,
# confirmed) per step and area; a step that emits records the candidate and its kind.
_SCAN = """
levels AS (
  SELECT s.area, list(s.urate ORDER BY s.pos) AS y, count(*) AS n, any_value(t.theta) AS theta
  FROM series s JOIN threshold t USING (area) GROUP BY s.area
),
machine(area, s, c, d, conf, emit_pos, emit_kind) AS (
  SELECT area, 1, 1, 1, false, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM levels WHERE theta IS NOT NULL
  UNION ALL
  SELECT area,
         CASE WHEN r = 2 THEN -s ELSE s END,
         CASE WHEN r IN (1, 2) THEN c + 1 ELSE c END,
         CASE WHEN r = 2 THEN 1 WHEN r = 3 THEN d + 1 ELSE d END,
         CASE WHEN r = 2 THEN false WHEN r = 3 THEN (s * y[c + 1] + theta <= s * y[c + d + 1]) ELSE conf END,
         CASE WHEN r = 2 THEN c END,
         CASE WHEN r = 2 THEN CASE WHEN s = 1 THEN 'peak' ELSE 'trough' END END
  FROM (
    SELECT m.area, m.s, m.c, m.d, m.conf, l.y, l.theta,
           CASE WHEN m.s * l.y[m.c + 1] > m.s * l.y[m.c + m.d + 1] THEN 1 WHEN m.conf THEN 2 ELSE 3 END AS r
    FROM machine m JOIN levels l USING (area)
    WHERE m.c + m.d < l.n
  )
),
points AS (SELECT area, emit_pos AS pos, emit_kind AS kind FROM machine WHERE emit_pos IS NOT NULL),
flagged AS (
  SELECT s.area, s.pos, s.quarter, s.urate,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM points p WHERE p.area = s.area AND p.pos = s.pos AND p.kind = 'peak')
              THEN 1 ELSE 0 END AS INTEGER) AS peak,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM points p WHERE p.area = s.area AND p.pos = s.pos AND p.kind = 'trough')
              THEN 1 ELSE 0 END AS INTEGER) AS trough,
         s.urate - lag(s.urate) OVER (PARTITION BY s.area ORDER BY s.pos) AS urate_diff
  FROM series s JOIN threshold t USING (area)
),
shifted AS (
  SELECT *, CAST(coalesce(lead(peak, 1) OVER (PARTITION BY area ORDER BY pos), 0) AS INTEGER) AS peak_lb
  FROM flagged
),
phases AS (
  SELECT *,
    CAST(sum(peak + trough) OVER w - greatest(peak, trough) AS INTEGER) AS epi,
    CAST(sum(peak_lb + trough) OVER w - greatest(peak_lb, trough) AS INTEGER) AS epi_lb,
    CAST(coalesce(sum(peak) OVER before, 0) AS INTEGER) AS cepi,
    CAST(coalesce(sum(peak_lb) OVER before, 0) AS INTEGER) AS cepi_lb
  FROM shifted
  WINDOW w AS (PARTITION BY area ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         before AS (PARTITION BY area ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
paced AS (SELECT *, avg(urate_diff) OVER (PARTITION BY area, epi) AS pace FROM phases)
"""

_WITH_SCAN = f"WITH RECURSIVE {_URATE_SERIES}, {_SCAN}"

# One row per emitted turning point with its quarter and level.
TURNING_POINTS_SQL = _WITH_SCAN + """
SELECT p.area, p.pos, s.quarter, p.kind, s.urate
FROM points p JOIN series s ON s.area = p.area AND s.pos = p.pos
"""

# Change from the previous position of the series.
FIRST_DIFFERENCE_SQL = f"""
WITH {_URATE_SERIES}
SELECT area, quarter, pos, urate, urate - lag(urate) OVER (PARTITION BY area ORDER BY pos) AS urate_diff
FROM series
"""

# Peak flags moved one row earlier; troughs stay.
SHIFT_PEAKS_SQL = _WITH_SCAN + """
SELECT area, pos, peak, trough, peak_lb, trough AS trough_lb FROM phases
"""

# Phase numbers, unshifted and with the shifted peaks.
EPISODE_IDS_SQL = _WITH_SCAN + """
SELECT area, pos, peak, trough, epi, epi_lb FROM phases
"""

# Cycle numbers, unshifted and with the shifted peaks.
CYCLE_IDS_SQL = _WITH_SCAN + """
SELECT area, pos, peak, cepi, cepi_lb FROM phases
"""

# Mean first difference of each phase on its rows.
EPISODE_PACE_SQL = _WITH_SCAN + """
SELECT area, pos, epi, urate_diff, pace FROM paced
"""

# One row per phase with its span and pace.
EPISODE_SUMMARY_SQL = _WITH_SCAN + """
SELECT area, epi, CAST(min(pos) AS INTEGER) AS start_pos, CAST(max(pos) AS INTEGER) AS end_pos,
       CAST(count(*) AS INTEGER) AS n_rows, arg_min(quarter, pos) AS start_quarter,
       arg_max(quarter, pos) AS end_quarter, avg(urate_diff) AS pace
FROM phases GROUP BY area, epi
"""

# Peak and trough quarters in order as text, with counts.
TURNING_POINT_CALENDAR_SQL = _WITH_SCAN + """
SELECT area,
       coalesce(string_agg(CASE WHEN peak = 1 THEN quarter END, ', ' ORDER BY pos), '') AS peaks,
       coalesce(string_agg(CASE WHEN trough = 1 THEN quarter END, ', ' ORDER BY pos), '') AS troughs,
       CAST(sum(peak) AS INTEGER) AS n_peaks, CAST(sum(trough) AS INTEGER) AS n_troughs
FROM phases GROUP BY area
"""

# Highest phase and cycle numbers per area.
CYCLE_COUNTS_SQL = _WITH_SCAN + """
SELECT area, max(epi) AS max_epi, max(cepi) AS max_cepi, max(epi) > 0 AS has_turning_point,
       max(cepi) - 1 AS last_complete_cycle
FROM phases GROUP BY area
"""

# Typed feed rows with a valid date and value, repeats kept.
CLEAN_OBSERVATIONS_SQL = f"""
WITH {_CLEAN_ROWS}
SELECT series_id, obs_date, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start,
       TRY_CAST(num AS DOUBLE) AS level, rs AS realtime_start, loaded_at
FROM clean
"""

# One row per distinct delivery, loaded_at aside, with the first landing and the copy count.
DEDUPE_OBSERVATIONS_SQL = """
SELECT series_id, date, value, realtime_start, realtime_end, min(loaded_at) AS loaded_at, count(*) AS copies
FROM observations GROUP BY series_id, date, value, realtime_start, realtime_end
"""

# Rows that cannot be parsed, with the first reason.
QUARANTINE_OBSERVATIONS_SQL = r"""
SELECT series_id, date, value, loaded_at,
       CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM observations)
WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(date, '%Y-%m-%d') IS NULL
   OR NOT (v IS NULL OR v = '.' OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
"""

# Feed rows of catalogued series with the area, iso3 and country name of the latest entry.
ATTACH_CATALOG_SQL = """
WITH entry AS (
  SELECT series_id, area, iso3 FROM series_catalog
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY updated_at DESC) = 1
)
SELECT o.series_id, o.date, o.value, e.area, e.iso3, c.country
FROM observations o JOIN entry e USING (series_id) LEFT JOIN countries c ON c.iso3 = e.iso3
"""

# Exact quarterly means of every clean level (all vintages and repeats) per area.
RESAMPLE_MEAN_SQL = f"""
WITH {_CLEAN_ROWS}
SELECT k.area, CAST(date_trunc('quarter', c.obs_date) AS DATE) AS quarter_start,
       CAST(avg(TRY_CAST(c.num AS DECIMAL(38, 18))) AS DOUBLE) AS urate, count(c.num) AS n_values
FROM clean c JOIN catalog k USING (series_id)
WHERE c.num IS NOT NULL
GROUP BY 1, 2
"""

# Per series: dates, revised dates, vintages and the size of revisions between first and latest.
REVISION_SUMMARY_SQL = f"""
WITH {_CLEAN_ROWS},
levels AS (SELECT series_id, obs_date, rs, loaded_at, TRY_CAST(num AS DOUBLE) AS level FROM clean WHERE num IS NOT NULL),
per_date AS (
  SELECT series_id, obs_date,
         arg_min(level, (rs, -epoch_us(loaded_at))) AS first_level,
         arg_max(level, (rs, loaded_at)) AS last_level
  FROM levels GROUP BY series_id, obs_date
),
per_series AS (
  SELECT series_id, count(*) AS n_dates, count(*) FILTER (WHERE last_level <> first_level) AS n_revised,
         avg(abs(last_level - first_level)) AS mean_abs_revision, max(abs(last_level - first_level)) AS max_abs_revision
  FROM per_date GROUP BY series_id
)
SELECT p.series_id, p.n_dates, p.n_revised, v.n_vintages, p.mean_abs_revision, p.max_abs_revision
FROM per_series p JOIN (SELECT series_id, count(DISTINCT rs) AS n_vintages FROM levels GROUP BY series_id) v USING (series_id)
"""

# Per series with rows landed more than 30 days after their publication day.
LATE_ARRIVALS_SQL = """
WITH rows AS (
  SELECT series_id, loaded_at, CAST(try_strptime(realtime_start, '%Y-%m-%d') AS DATE) AS rs
  FROM observations WHERE regexp_full_match(realtime_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT series_id, count(*) AS n_late,
       CAST(max(floor(date_diff('second', CAST(rs AS TIMESTAMP), loaded_at) / 86400)) AS INTEGER) AS max_delay_days,
       max(loaded_at) AS last_loaded_at
FROM rows WHERE rs IS NOT NULL AND loaded_at > CAST(rs AS TIMESTAMP) + INTERVAL 30 DAY
GROUP BY series_id
"""

# Per series: rows, missing, invalid, exactly repeated and revised counts, and the span of dates.
PANEL_QUALITY_REPORT_SQL = r"""
WITH typed AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM observations
),
flags AS (
  SELECT *, d IS NOT NULL AND (v IS NULL OR v = '.') AS missing,
         d IS NULL AS bad_date,
         d IS NOT NULL AND NOT (v IS NULL OR v = '.'
           OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_value
  FROM typed
),
per_series AS (
  SELECT series_id, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
         count(*) FILTER (WHERE bad_value) AS n_bad_value, count(*) FILTER (WHERE bad_date) AS n_bad_date,
         min(d) AS first_date, max(d) AS last_date
  FROM flags GROUP BY series_id
),
copies AS (
  SELECT series_id, count(*) AS n_distinct FROM (SELECT DISTINCT series_id, date, value, realtime_start, realtime_end, loaded_at FROM observations) GROUP BY series_id
),
revised AS (
  SELECT series_id, count(*) FILTER (WHERE n > 1) AS n_revised_dates
  FROM (SELECT series_id, date, count(DISTINCT realtime_start) AS n FROM typed WHERE d IS NOT NULL GROUP BY series_id, date)
  GROUP BY series_id
)
SELECT p.series_id, p.n_rows, p.n_missing, p.n_bad_value, p.n_bad_date, p.n_rows - c.n_distinct AS n_exact_copies,
       coalesce(r.n_revised_dates, 0) AS n_revised_dates, p.first_date, p.last_date
FROM per_series p JOIN copies c USING (series_id) LEFT JOIN revised r USING (series_id)
"""

# Per area: catalogued series, series with real levels, span, rows and the share without a level.
CATALOG_COVERAGE_SQL = f"""
WITH {_CLEAN_ROWS},
mapped AS (SELECT k.area, c.series_id, c.obs_date, c.num FROM clean c JOIN catalog k USING (series_id)),
per_series AS (
  SELECT k.area, k.series_id, count(m.series_id) AS n_rows, count(m.num) AS n_levels,
         min(CASE WHEN m.num IS NOT NULL THEN m.obs_date END) AS first_date,
         max(CASE WHEN m.num IS NOT NULL THEN m.obs_date END) AS last_date
  FROM catalog k LEFT JOIN mapped m ON m.series_id = k.series_id AND m.area = k.area
  GROUP BY k.area, k.series_id
)
SELECT area, count(*) AS n_series, count(*) FILTER (WHERE n_levels > 0) AS n_series_with_data,
       min(first_date) AS first_date, max(last_date) AS last_date, sum(n_rows) AS n_rows,
       CASE WHEN sum(n_rows) > 0 THEN (sum(n_rows) - sum(n_levels)) / sum(n_rows) END AS missing_share
FROM per_series GROUP BY area
"""

# Series observed but not catalogued, and catalogued but never observed.
ORPHAN_SERIES_SQL = """
WITH observed AS (
  SELECT series_id, count(*) AS n_rows FROM (
    SELECT series_id FROM observations UNION ALL SELECT series_id FROM series_payloads
  ) GROUP BY series_id
),
listed AS (SELECT DISTINCT series_id FROM series_catalog)
SELECT o.series_id, 'uncatalogued' AS kind, o.n_rows FROM observed o ANTI JOIN listed l USING (series_id)
UNION ALL
SELECT l.series_id, 'no_data' AS kind, 0 AS n_rows FROM listed l ANTI JOIN observed o USING (series_id)
"""

# First day of the quarter named by a label (yyyyQn, either letter case), as an expression on {x}.
_LABEL_START = (
    "make_date(CAST(regexp_extract({x}, '^\\s*([0-9]{{4}})[Qq]([1-4])\\s*$', 1) AS INTEGER), "
    "CAST(regexp_extract({x}, '^\\s*([0-9]{{4}})[Qq]([1-4])\\s*$', 2) AS INTEGER) * 3 - 2, 1)"
)

# Typed parameter rows with how many rows share the area.
READ_PARAMETERS_SQL = f"""
SELECT area, x_multiplier_choice AS multiplier,
       CASE WHEN tlb IS NULL OR trim(tlb) = '' THEN NULL ELSE {_LABEL_START.format(x="trim(tlb)")} END AS start_quarter,
       CAST(count(*) OVER (PARTITION BY area) AS INTEGER) AS n_rows
FROM area_parameters
"""

# Every quarterly row with its area's parameters.
ATTACH_PARAMETERS_SQL = f"""
WITH params AS ({READ_PARAMETERS_SQL})
SELECT q.area, q.quarter, q.urate, p.multiplier, p.start_quarter
FROM quarterly_measures q JOIN params p USING (area)
"""

# Quarterly rows of every area (no area excluded by default).
EXCLUDE_KEYS_SQL = "SELECT area, quarter, urate, ln_lforce, ln_nks FROM quarterly_measures"

# Each distinct label with its first day and canonical spelling.
QUARTER_LABELS_SQL = f"""
SELECT quarter, {_LABEL_START.format(x="quarter")} AS quarter_start, upper(trim(quarter)) AS label
FROM (SELECT DISTINCT quarter FROM quarterly_measures)
"""

# The series cut at the area's start bound and renumbered, with differences taken before the cut.
TRIM_START_SQL = f"""
WITH {_URATE_SERIES},
params AS ({READ_PARAMETERS_SQL}),
diffed AS (
  SELECT s.area, s.quarter, s.urate, {_LABEL_START.format(x="s.quarter")} AS quarter_start,
         s.urate - lag(s.urate) OVER (PARTITION BY s.area ORDER BY s.pos) AS urate_diff, p.start_quarter
  FROM series s JOIN params p USING (area)
)
SELECT area, quarter, CAST(row_number() OVER (PARTITION BY area ORDER BY quarter_start) - 1 AS INTEGER) AS pos,
       urate, urate_diff
FROM diffed WHERE start_quarter IS NULL OR quarter_start >= start_quarter
"""

# Chord slopes through the first two and the last two peaks.
EDGE_SLOPES_SQL = _WITH_SCAN + """
SELECT area, CAST(count(*) FILTER (WHERE peak = 1) AS INTEGER) AS n_peaks,
       CASE WHEN count(*) FILTER (WHERE peak = 1) >= 2 THEN
         (ys[2] - ys[1]) / (xs[2] - xs[1]) END AS head_slope,
       CASE WHEN count(*) FILTER (WHERE peak = 1) >= 2 THEN
         (ys[len(ys)] - ys[len(ys) - 1]) / (xs[len(xs)] - xs[len(xs) - 1]) END AS tail_slope
FROM (
  SELECT *, list(urate ORDER BY pos) FILTER (WHERE peak = 1) OVER (PARTITION BY area) AS ys,
         list(CAST(pos AS DOUBLE) ORDER BY pos) FILTER (WHERE peak = 1) OVER (PARTITION BY area) AS xs
  FROM phases
)
GROUP BY area, ys, xs
"""

# Each contraction (peak to trough) and the recovery after it (trough to the next peak).
PLUCK_AMPLITUDES_SQL = _WITH_SCAN + """
SELECT area, quarter AS peak_quarter, q1 AS trough_quarter, u1 - urate AS rise, CAST(p1 - pos AS INTEGER) AS quarters_up,
       CASE WHEN k2 = 'peak' THEN u1 - u2 END AS fall,
       CAST(CASE WHEN k2 = 'peak' THEN p2 - p1 END AS INTEGER) AS quarters_down
FROM (
  SELECT p.area, p.pos, p.kind, s.quarter, s.urate,
         lead(p.kind) OVER w AS k1, lead(p.pos) OVER w AS p1, lead(s.quarter) OVER w AS q1, lead(s.urate) OVER w AS u1,
         lead(p.kind, 2) OVER w AS k2, lead(p.pos, 2) OVER w AS p2, lead(s.urate, 2) OVER w AS u2
  FROM points p JOIN series s ON s.area = p.area AND s.pos = p.pos
  WINDOW w AS (PARTITION BY p.area ORDER BY p.pos)
)
WHERE kind = 'peak' AND k1 = 'trough'
"""

# Turning-point counts per area under a grid of multipliers: the scan keyed by area and multiplier.
THRESHOLD_SENSITIVITY_SQL = """
WITH RECURSIVE base AS (SELECT DISTINCT * FROM quarterly_measures),
numbered AS (
  SELECT area AS a, upper(trim(quarter)) AS quarter, urate,
         CAST(row_number() OVER (PARTITION BY area ORDER BY upper(trim(quarter))) - 1 AS INTEGER) AS pos
  FROM base WHERE urate IS NOT NULL AND NOT isnan(urate)
),
grid AS (SELECT CAST(unnest([0.25, 0.5, 1.0, 1.5, 2.0]) AS DOUBLE) AS m),
series AS (SELECT a || '|' || CAST(m AS VARCHAR) AS area, a, m, quarter, urate, pos FROM numbered, grid),
threshold AS (
  SELECT area, CASE WHEN count(*) >= 2 THEN any_value(m) * stddev_samp(urate) END AS theta
  FROM series GROUP BY area
),
""" + _SCAN + """
SELECT any_value(s.a) AS area, any_value(s.m) AS multiplier,
       CAST(count(p.pos) FILTER (WHERE p.kind = 'peak') AS INTEGER) AS n_peaks,
       CAST(count(p.pos) FILTER (WHERE p.kind = 'trough') AS INTEGER) AS n_troughs,
       arg_min(s.quarter, s.pos) FILTER (WHERE p.kind = 'peak') AS first_peak
FROM series s LEFT JOIN points p ON p.area = s.area AND p.pos = s.pos
GROUP BY s.area
"""

# Quarters missing strictly inside each area's panel span, with the length of their run.
QUARTER_HOLES_SQL = f"""
WITH panel AS ({BUILD_PANEL_SQL}),
starts AS (SELECT area, {_LABEL_START.format(x="quarter")} AS q FROM panel),
gaps AS (
  SELECT area, q, lag(q) OVER (PARTITION BY area ORDER BY q) AS prev FROM starts
),
runs AS (
  SELECT area, prev, q, CAST(date_diff('month', prev, q) / 3 - 1 AS INTEGER) AS run_length
  FROM gaps WHERE prev IS NOT NULL AND date_diff('month', prev, q) > 3
)
SELECT area, CAST(year(m) AS VARCHAR) || 'Q' || CAST(quarter(m) AS VARCHAR) AS quarter, run_length
FROM runs, LATERAL (SELECT unnest(generate_series(prev + INTERVAL 3 MONTH, q - INTERVAL 3 MONTH, INTERVAL 3 MONTH)) AS m)
"""

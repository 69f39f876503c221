-- Parsed schedule lines and their outcome under each cleaning profile.
WITH raw AS (
  SELECT value, file_name, line_no,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM section_lines
),
fields AS (
  SELECT value, file_name, line_no,
         CAST(len(f) AS INTEGER) AS n_fields,
         f[4] AS semester, f[5] AS dept, f[6] AS location, f[8] AS time_slot,
         CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS enrolled,
         CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS capacity,
         f[11] AS capacity_raw,
         regexp_split_to_array(f[4], '[ \t\n\x0B\f\r]+')[2] AS year_text,
         regexp_split_to_array(f[6], '[ \t\n\x0B\f\r]+')[1] AS hall
  FROM raw
),
parsed AS (
  SELECT value, file_name, line_no, n_fields, semester, dept, location, time_slot,
         enrolled, capacity, capacity_raw,
         CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]+') THEN TRY_CAST(year_text AS INTEGER) END AS year,
         hall
  FROM fields
),
profiles(profile, min_fields, r_cap, r_2017, r_unknown_loc, r_arr, r_early, r_unknown_slot, r_late,
         need_year, need_enrolled, need_capacity) AS (
  VALUES ('enrollment', 11, true, true, false, false, false, false, false, true, true, false),
         ('dept', 11, true, false, true, true, true, false, false, true, true, false),
         ('capacity', 11, true, true, false, false, false, false, false, true, false, true),
         ('slot', 10, false, false, true, true, true, true, true, false, true, false),
         ('utilization', 11, true, false, true, true, true, false, false, true, true, true),
         ('fit', 11, true, true, true, false, false, false, false, false, true, true)
),
outcomes AS (
  SELECT p.profile, x.*,
    CASE
      WHEN x.n_fields > 11 THEN 'overlong'
      WHEN x.n_fields < p.min_fields THEN 'short'
      WHEN (p.r_cap AND coalesce(x.capacity_raw IN ('0', '1'), false))
        OR (p.r_2017 AND coalesce(contains(x.semester, '2017'), false))
        OR (p.r_unknown_loc AND coalesce(contains(x.location, 'Unknown'), false))
        OR (p.r_arr AND coalesce(contains(x.location, 'Arr Arr'), false))
        OR (p.r_early AND coalesce(contains(x.time_slot, 'Before 8:00AM'), false))
        OR (p.r_unknown_slot AND coalesce(contains(x.time_slot, 'Unknown'), false))
        OR (p.r_late AND coalesce(contains(x.time_slot, '10:00PM and Later'), false)) THEN 'filtered'
      WHEN p.need_year AND x.year IS NULL THEN 'bad_year'
      WHEN p.need_enrolled AND x.enrolled IS NULL THEN 'bad_enrolled'
      WHEN p.need_capacity AND x.capacity IS NULL THEN 'bad_capacity'
      ELSE 'kept'
    END AS outcome
  FROM parsed x CROSS JOIN profiles p
),
kept AS (
  SELECT * FROM outcomes WHERE outcome = 'kept'
)

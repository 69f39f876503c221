--uses-preamble
, rows AS (
  SELECT semester, location, string_split(regexp_replace(value, ',+$', ''), ',')[7] AS days, time_slot,
         split_part(value, ',', 1) AS class_nbr
  FROM kept
  WHERE profile = 'utilization'
    AND coalesce(regexp_split_to_array(location, '[ \t\n\x0B\f\r]+')[2], '') <> ''
),
per_section AS (
  SELECT semester, location, days, time_slot, class_nbr, CAST(count(*) AS BIGINT) AS lines
  FROM rows WHERE days IS NOT NULL AND days <> ''
  GROUP BY semester, location, days, time_slot, class_nbr
),
per_group AS (
  SELECT semester, location, days, time_slot, CAST(count(*) AS BIGINT) AS sections
  FROM per_section GROUP BY semester, location, days, time_slot HAVING count(*) >= 2
)
SELECT s.semester, s.location, s.days, s.time_slot, s.class_nbr, s.lines, g.sections
FROM per_section s JOIN per_group g
  ON s.semester = g.semester AND s.location = g.location AND s.days = g.days AND s.time_slot = g.time_slot

--uses-preamble
, meets AS (
  SELECT DISTINCT k.year, lower(regexp_split_to_array(k.semester, '[ \t\n\x0B\f\r]+')[1]) AS term, d.day, k.time_slot,
         k.location, k.enrolled > 0 AS taken
  FROM kept k JOIN (VALUES ('M'), ('T'), ('W'), ('R'), ('F'), ('S')) d(day)
    ON regexp_full_match(string_split(k.value, ',')[7], '[MTWRFS]+') AND contains(string_split(k.value, ',')[7], d.day)
  WHERE k.profile = 'slot' AND k.year IS NOT NULL
),
newest AS (
  SELECT location, retired_year, regexp_split_to_array(location, '[ \t\n\x0B\f\r]+')[1] AS hall FROM rooms
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY room_id DESC) = 1
),
hours AS (SELECT DISTINCT year, term, day, time_slot FROM meets)
SELECT h.year, h.term, r.hall, h.day, h.time_slot,
       count(m.location) AS rooms_in_use, count(*) AS rooms_in_service, 100.0 * count(m.location) / count(*) AS use_pct
FROM hours h JOIN newest r ON r.retired_year IS NULL OR r.retired_year >= h.year
LEFT JOIN meets m ON m.taken AND m.location = r.location AND m.year = h.year AND m.term = h.term
  AND m.day = h.day AND m.time_slot = h.time_slot
GROUP BY ALL

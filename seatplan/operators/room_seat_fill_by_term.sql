--uses-preamble
, meets AS (
  SELECT k.year, lower(regexp_split_to_array(k.semester, '[ \t\n\x0B\f\r]+')[1]) AS term, d.day, k.time_slot,
         k.location, split_part(k.value, ',', 1) AS section, max(k.enrolled) AS students
  FROM kept k JOIN (VALUES ('M'), ('T'), ('W'), ('R'), ('F'), ('S')) d(day)
    ON regexp_full_match(string_split(k.value, ',')[7], '[MTWRFS]+') AND contains(string_split(k.value, ',')[7], d.day)
  WHERE k.profile = 'slot' AND k.year IS NOT NULL GROUP BY ALL
),
newest AS (SELECT * FROM rooms QUALIFY row_number() OVER (PARTITION BY location ORDER BY room_id DESC) = 1),
used AS (
  SELECT year, term, location, count(DISTINCT (day, time_slot)) AS hours, CAST(sum(students) AS BIGINT) AS students
  FROM meets WHERE students > 0 GROUP BY ALL
)
SELECT t.year, t.term, r.room_id, r.location, r.seats, coalesce(u.hours, 0) AS hours_in_use, coalesce(u.students, 0) AS student_hours,
       CASE WHEN r.seats > 0 AND u.hours > 0 THEN 100.0 * u.students / (CAST(r.seats AS BIGINT) * u.hours) END AS seat_fill_pct
FROM (SELECT DISTINCT year, term FROM meets) t JOIN newest r ON r.retired_year IS NULL OR r.retired_year >= t.year
LEFT JOIN used u ON u.year = t.year AND u.term = t.term AND u.location = r.location

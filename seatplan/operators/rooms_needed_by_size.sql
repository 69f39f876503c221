--uses-preamble
, needs AS (
  SELECT k.year, lower(regexp_split_to_array(k.semester, '[ \t\n\x0B\f\r]+')[1]) AS term, d.day, k.time_slot,
         split_part(k.value, ',', 1) AS section, max(k.enrolled) AS need
  FROM kept k JOIN (VALUES ('M'), ('T'), ('W'), ('R'), ('F'), ('S')) d(day)
    ON regexp_full_match(string_split(k.value, ',')[7], '[MTWRFS]+') AND contains(string_split(k.value, ',')[7], d.day)
  WHERE k.profile = 'slot' AND k.year IS NOT NULL
  GROUP BY ALL HAVING need > 0
),
newest AS (
  SELECT location, seats, retired_year FROM rooms
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY room_id DESC) = 1
),
counts AS (
  SELECT s.year, s.term, s.need AS seats, n.day, n.time_slot, count(*) AS sections
  FROM (SELECT DISTINCT year, term, need FROM needs) s JOIN needs n ON n.year = s.year AND n.term = s.term AND n.need >= s.need
  GROUP BY ALL
),
peaks AS (SELECT year, term, seats, max(sections) AS rooms_needed FROM counts GROUP BY ALL)
SELECT p.year, p.term, p.seats, p.rooms_needed,
       (SELECT count(*) FROM counts c WHERE c.year = p.year AND c.term = p.term AND c.seats = p.seats AND c.sections = p.rooms_needed) AS peak_hours,
       (SELECT count(*) FROM newest r WHERE r.seats >= p.seats AND (r.retired_year IS NULL OR r.retired_year >= p.year)) AS rooms_available
FROM peaks p

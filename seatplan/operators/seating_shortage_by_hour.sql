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
hours AS (SELECT year, term, day, time_slot, count(*) AS sections FROM needs GROUP BY ALL),
yearly AS (
  SELECT y.year, r.seats FROM (SELECT DISTINCT year FROM hours) y
  JOIN newest r ON r.seats IS NOT NULL AND (r.retired_year IS NULL OR r.retired_year >= y.year)
),
-- For each size that a section of the hour needs: sections at least as large, less rooms that hold them.
gaps AS (
  SELECT n.year, n.term, n.day, n.time_slot, n.need,
         (SELECT count(*) FROM needs o WHERE o.year = n.year AND o.term = n.term AND o.day = n.day
            AND o.time_slot = n.time_slot AND o.need >= n.need)
         - (SELECT count(*) FROM yearly r WHERE r.year = n.year AND r.seats >= n.need) AS gap
  FROM (SELECT DISTINCT year, term, day, time_slot, need FROM needs) n
)
SELECT h.year, h.term, h.day, h.time_slot, h.sections,
       (SELECT count(*) FROM yearly r WHERE r.year = h.year) AS rooms, greatest(0, max(g.gap)) AS unseated
FROM hours h JOIN gaps g USING (year, term, day, time_slot)
GROUP BY ALL

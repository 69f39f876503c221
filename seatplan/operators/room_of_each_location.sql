--uses-preamble
, places AS (
  SELECT location, max(room_id) AS room_id,
         lower(trim(regexp_replace(location, '[ \t\n\x0B\f\r\x{00A0}]+', ' ', 'g'))) AS place
  FROM rooms GROUP BY location
)
, texts AS (
  SELECT location, count(*) AS lines,
         lower(trim(regexp_replace(location, '[ \t\n\x0B\f\r\x{00A0}]+', ' ', 'g'))) AS place
  FROM parsed WHERE n_fields = 11 GROUP BY location
)
, found AS (
  SELECT location, lines,
         (SELECT max(room_id) FROM places p WHERE p.location = t.location) AS exact,
         (SELECT max(room_id) FROM places p WHERE p.place = t.place) AS alike
  FROM texts t
)
SELECT location, lines,
       CASE WHEN exact IS NOT NULL THEN 'exact' WHEN alike IS NOT NULL THEN 'alike' ELSE 'none' END AS match,
       coalesce(exact, alike) AS room_id
FROM found

--uses-preamble
, y AS (SELECT DISTINCT year FROM kept WHERE profile = 'capacity')
, u AS (SELECT DISTINCT year, location FROM kept WHERE profile = 'capacity')
SELECT y.year, r.room_id, r.location, r.seats
FROM y JOIN rooms r ON r.retired_year IS NULL OR r.retired_year >= y.year
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.year = y.year AND u.location = r.location)

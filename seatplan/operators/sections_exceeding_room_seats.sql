--uses-preamble
, r AS (SELECT location, max(room_id) AS room_id FROM rooms GROUP BY location)
, rs AS (SELECT r.location, r.room_id, x.seats FROM r JOIN rooms x ON x.room_id = r.room_id)
SELECT k.file_name, k.line_no, k.location, rs.room_id, rs.seats, k.capacity, k.enrolled
FROM kept k JOIN rs ON k.location = rs.location
WHERE k.profile = 'fit' AND rs.seats IS NOT NULL AND k.capacity > rs.seats

WITH e AS (SELECT DISTINCT * FROM enrollment_feed)
SELECT a.event_id, a.class_nbr, a.op, a.status, a.enrolled, a.capacity, a.location,
       a.event_time AS valid_from,
       (SELECT b.event_time FROM e b WHERE b.class_nbr = a.class_nbr
          AND (b.event_time > a.event_time OR (b.event_time = a.event_time AND b.event_id > a.event_id))
        ORDER BY b.event_time, b.event_id LIMIT 1) AS valid_to,
       NOT EXISTS (SELECT 1 FROM e b WHERE b.class_nbr = a.class_nbr
          AND (b.event_time > a.event_time OR (b.event_time = a.event_time AND b.event_id > a.event_id))) AS is_current
FROM e a

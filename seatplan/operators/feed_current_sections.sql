WITH e AS (SELECT DISTINCT * FROM enrollment_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY class_nbr ORDER BY event_time DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY class_nbr) AS events
  FROM e
)
SELECT class_nbr, semester, dept, location, time_slot, enrolled, capacity, status,
       event_id AS last_event_id, event_time AS last_event_time, CAST(events AS BIGINT) AS events
FROM ranked WHERE rn = 1 AND op = 'upsert'

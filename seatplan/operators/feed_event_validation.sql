WITH e AS (SELECT DISTINCT * FROM enrollment_feed),
r AS (
  SELECT event_id, class_nbr, op,
    CASE
      WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
      WHEN op = 'upsert' AND (enrolled IS NULL OR capacity IS NULL) THEN 'missing_count'
      WHEN coalesce(enrolled < 0, false) OR coalesce(capacity < 0, false) THEN 'negative_count'
      WHEN arrival_time < event_time THEN 'arrived_before_event'
    END AS reason
  FROM e
)
SELECT * FROM r WHERE reason IS NOT NULL

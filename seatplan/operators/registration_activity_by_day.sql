SELECT semester, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events, CAST(count(DISTINCT class_nbr) AS BIGINT) AS sections
FROM enrollment_feed
GROUP BY 1, 2

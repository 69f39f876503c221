WITH e AS (SELECT DISTINCT * FROM enrollment_feed)
SELECT event_id, class_nbr, semester, event_time, arrival_time,
       CAST(epoch_us(arrival_time) - epoch_us(event_time) AS BIGINT) AS delay_us
FROM e WHERE epoch_us(arrival_time) - epoch_us(event_time) > 86400000000

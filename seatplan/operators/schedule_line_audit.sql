--uses-preamble
SELECT profile, outcome, CAST(count(*) AS BIGINT) AS lines
FROM outcomes
GROUP BY profile, outcome

--uses-preamble
, s AS (SELECT hall, year, sum(enrolled) AS e, sum(capacity) AS c FROM kept WHERE profile = 'utilization' GROUP BY hall, year)
, t AS (SELECT hall, year, CAST(e AS DOUBLE) / CAST(c AS DOUBLE) * 100 AS v FROM s WHERE c <> 0)
, f AS (
  SELECT hall, count(*) AS years, regr_slope(v, CAST(year AS DOUBLE)) AS slope,
         regr_intercept(v, CAST(year AS DOUBLE)) AS icpt, max(year) + 1 AS fy
  FROM t GROUP BY hall HAVING count(*) >= 2
)
SELECT hall, CAST(years AS BIGINT) AS years, slope, CAST(fy AS INTEGER) AS forecast_year, icpt + slope * fy AS forecast
FROM f

--uses-preamble
, t AS (SELECT dept, year, sum(enrolled) AS v FROM kept WHERE profile = 'dept' GROUP BY dept, year)
, f AS (
  SELECT dept, count(*) AS years, regr_slope(CAST(v AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
         regr_intercept(CAST(v AS DOUBLE), CAST(year AS DOUBLE)) AS icpt, max(year) + 1 AS fy
  FROM t GROUP BY dept HAVING count(*) >= 2
)
SELECT dept, CAST(years AS BIGINT) AS years, slope, CAST(fy AS INTEGER) AS forecast_year, icpt + slope * fy AS forecast
FROM f

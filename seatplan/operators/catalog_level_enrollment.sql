--uses-preamble
, entries AS (
  SELECT year, enrolled, string_split(regexp_replace(value, ',+$', ''), ',')[2] AS entry
  FROM kept WHERE profile = 'enrollment'
), parts AS (
  SELECT year, enrolled,
         CASE WHEN regexp_full_match(entry, '[0-9]{1,9}[A-Za-z]+')
              THEN CAST(regexp_extract(entry, '^[0-9]+') AS INTEGER) // 100 * 100 END AS level,
         CASE WHEN regexp_full_match(entry, '[0-9]{1,9}[A-Za-z]+')
              THEN regexp_extract(entry, '[A-Za-z]+$') END AS component
  FROM entries
)
SELECT year, level, component, CAST(sum(enrolled) AS BIGINT) AS enrolled FROM parts GROUP BY year, level, component

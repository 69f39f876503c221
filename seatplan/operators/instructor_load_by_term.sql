--uses-preamble
, sections AS (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',')[9] AS instructor, semester,
         split_part(value, ',', 1) AS class_nbr, count(*) AS lines,
         max(enrolled) AS enrolled, max(capacity) AS capacity
  FROM kept WHERE profile = 'fit'
  GROUP BY ALL
)
SELECT instructor, semester, CAST(count(*) AS BIGINT) AS sections, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(capacity) AS BIGINT) AS capacity
FROM sections GROUP BY instructor, semester

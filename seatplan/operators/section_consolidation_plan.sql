--uses-preamble
, sections AS (
  SELECT year, lower(regexp_split_to_array(semester, '[ \t\n\x0B\f\r]+')[1]) AS term, dept, string_split(value, ',')[2] AS catalog,
         split_part(value, ',', 1) AS nbr, CAST(greatest(max(enrolled), 0) AS BIGINT) AS e, CAST(greatest(max(capacity), 0) AS BIGINT) AS c
  FROM kept WHERE profile = 'fit' AND year IS NOT NULL GROUP BY ALL
),
courses AS (
  SELECT year, term, dept, catalog, count(*) AS sections, CAST(sum(e) AS BIGINT) AS enrolled, CAST(sum(c) AS BIGINT) AS capacity,
         list_reverse_sort(list(c)) AS sizes
  FROM sections GROUP BY ALL HAVING count(*) > 1
),
-- All prefixes of the sections by falling size, from none to all.
prefixes AS (
  SELECT *, CAST(n AS BIGINT) AS needed, CAST(coalesce(list_sum(sizes[1:n]), 0) AS BIGINT) AS held
  FROM (SELECT *, unnest(range(0, sections + 1)) AS n FROM courses)
)
SELECT year, term, dept, catalog, sections, enrolled, capacity, needed AS sections_needed, capacity - held AS seats_freed
FROM prefixes WHERE held >= enrolled OR needed = sections
QUALIFY row_number() OVER (PARTITION BY year, term, dept, catalog ORDER BY needed) = 1

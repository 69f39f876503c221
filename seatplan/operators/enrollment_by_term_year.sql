--uses-preamble
SELECT regexp_split_to_array(semester, '[ \t\n\x0B\f\r]+')[1] AS term, year,
       CAST(sum(enrolled) AS BIGINT) AS enrolled
FROM kept WHERE profile = 'enrollment'
GROUP BY 1, 2

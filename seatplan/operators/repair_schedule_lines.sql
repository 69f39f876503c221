--uses-preamble
, lost AS (
  SELECT file_name, line_no, regexp_extract_all(value || ',', '("(?s:.*?)"|[^,]*),', 1) AS f
  FROM parsed
  WHERE n_fields <> 11 OR year IS NULL OR enrolled IS NULL OR capacity IS NULL
),
texts AS (
  SELECT file_name, line_no, len(f) AS n,
         list_transform(f, lambda x: regexp_replace(
           CASE WHEN len(x) > 1 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END,
           '^[ \t\n\x0B\f\r\x{A0}]+|[ \t\n\x0B\f\r\x{A0}]+$', '', 'g')) AS f
  FROM lost
),
tokens AS (
  SELECT *, list_filter(regexp_split_to_array(f[4], '[ \t\n\x0B\f\r\x{A0}]+'), lambda t: regexp_full_match(t, '[0-9]{4}')) AS years,
         list_filter(regexp_split_to_array(f[4], '[ \t\n\x0B\f\r\x{A0}]+'), lambda t: t <> '' AND NOT regexp_full_match(t, '[0-9]{4}')) AS others
  FROM texts WHERE n >= 11
)
SELECT file_name, line_no, f[1] AS class_nbr, f[2] AS catalog, f[3] AS title, lower(others[1]) AS term,
       CAST(years[1] AS INTEGER) AS year, f[5] AS dept, f[6] AS location, f[7] AS days, f[8] AS time_slot,
       f[9] AS instructor, TRY_CAST(f[10] AS INTEGER) AS enrolled, TRY_CAST(f[11] AS INTEGER) AS capacity
FROM tokens
WHERE len(years) = 1 AND len(others) > 0
  AND regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL

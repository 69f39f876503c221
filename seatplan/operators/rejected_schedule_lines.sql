--uses-preamble
SELECT profile, file_name, line_no, value, outcome AS reason
FROM outcomes
WHERE outcome NOT IN ('kept', 'filtered')

--uses-preamble
SELECT file_name, line_no, n_fields, semester, dept, location, time_slot,
       enrolled, capacity, capacity_raw, year, hall
FROM parsed

--uses-preamble
SELECT profile, file_name, line_no, semester, dept, location, time_slot,
       enrolled, capacity, year, hall
FROM kept

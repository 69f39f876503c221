--uses-preamble
SELECT file_name, line_no, hall,
       CAST(capacity AS BIGINT) - enrolled AS empty_seats,
       CAST(enrolled AS BIGINT) - capacity AS excess_students
FROM kept WHERE profile = 'fit'

--uses-preamble
, flags AS (
  SELECT file_name, line_no,
         bool_or(profile = 'enrollment' AND outcome = 'kept') AS kept_enrollment,
         bool_or(profile = 'dept' AND outcome = 'kept') AS kept_dept,
         bool_or(profile = 'capacity' AND outcome = 'kept') AS kept_capacity,
         bool_or(profile = 'slot' AND outcome = 'kept') AS kept_slot,
         bool_or(profile = 'utilization' AND outcome = 'kept') AS kept_utilization,
         bool_or(profile = 'fit' AND outcome = 'kept') AS kept_fit
  FROM outcomes GROUP BY file_name, line_no
)
SELECT p.file_name, p.line_no, p.n_fields, p.semester, p.dept, p.location, p.time_slot,
       p.enrolled, p.capacity, p.capacity_raw, p.year, p.hall,
       f.kept_enrollment, f.kept_dept, f.kept_capacity, f.kept_slot, f.kept_utilization, f.kept_fit
FROM parsed p JOIN flags f ON p.file_name = f.file_name AND p.line_no = f.line_no

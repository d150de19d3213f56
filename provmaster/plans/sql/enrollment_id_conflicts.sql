-- Enrollment ids with several npis.
SELECT ENRLMT_ID AS enrollment_id, count(DISTINCT NPI) AS npi_count,
  array_to_string(list_sort(list_distinct(list(NPI))), '; ') AS npis
FROM enrollments WHERE ENRLMT_ID IS NOT NULL GROUP BY ENRLMT_ID HAVING count(DISTINCT NPI) >= 2

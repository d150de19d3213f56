-- Npis with several enrollment ids.
SELECT NPI AS npi, count(DISTINCT ENRLMT_ID) AS enrollment_count,
  coalesce(array_to_string(list_sort(list_distinct(list(STATE_CD) FILTER (WHERE STATE_CD IS NOT NULL))), '; '), '') AS states
FROM enrollments GROUP BY NPI HAVING count(DISTINCT ENRLMT_ID) >= 2

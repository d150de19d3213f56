-- Each distinct tax-id value's status and row count.
SELECT ein,
  CASE WHEN upper(trim(coalesce(ein, ''), ' ')) IN ('', '<UNAVAIL>', 'UNAVAIL', 'NA', 'N/A')
       THEN 'suppressed_unavail' ELSE 'present_unexpected' END AS tin_status,
  count(*) AS rows
FROM npi_registry GROUP BY ein

-- Per billing organization, the individuals.
WITH {shared}
SELECT bill_npi, array_to_string(list_sort(list_distinct(list(ind_npi))), '; ') AS from_npis, count(DISTINCT ind_npi) AS in_count
FROM rel WHERE ind_npi IS NOT NULL AND bill_npi IS NOT NULL GROUP BY bill_npi

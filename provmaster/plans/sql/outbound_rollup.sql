-- Per individual, the billing organizations.
WITH {shared}
SELECT ind_npi, array_to_string(list_sort(list_distinct(list(bill_npi))), '; ') AS billing_npis,
  coalesce(array_to_string(list_sort(list_distinct(list(bill_org_name) FILTER (WHERE bill_org_name <> ''))), '; '), '') AS billing_orgs,
  count(DISTINCT bill_npi) AS out_count
FROM rel WHERE ind_npi IS NOT NULL AND bill_npi IS NOT NULL GROUP BY ind_npi

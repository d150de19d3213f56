-- Distinct raw postal codes with their five-character prefix.
SELECT zip, substr(replace(trim(coalesce(zip, ''), ' '), '-', ''), 1, 5) AS zip5 FROM (
  SELECT zip FROM npi_registry UNION SELECT ZIP_CD FROM facilities)

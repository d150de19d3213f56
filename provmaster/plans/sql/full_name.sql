-- Display names of person rows.
SELECT npi, first_name, last_name,
  trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS individual_name
FROM npi_registry WHERE entity_type = '1'

-- Each distinct entity type, its label and row count.
SELECT entity_type,
  CASE entity_type WHEN '1' THEN 'Individual (Type 1)' WHEN '2' THEN 'Organization (Type 2)' ELSE 'Unknown' END AS type_label,
  count(*) AS rows
FROM npi_registry GROUP BY entity_type

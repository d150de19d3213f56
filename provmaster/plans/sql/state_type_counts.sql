-- Current providers by state and type with subtotals.
WITH {shared},
s AS (
  SELECT state, CASE entity_type WHEN '1' THEN 'Individual (Type 1)' WHEN '2' THEN 'Organization (Type 2)' ELSE 'Unknown' END AS type_label FROM current_rows)
SELECT state, type_label, CASE grouping(state, type_label) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'total' END AS level,
  count(*) AS provider_count
FROM s GROUP BY ROLLUP (state, type_label)

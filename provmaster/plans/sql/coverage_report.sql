-- The twelve coverage rows in metric order.
WITH {shared}
SELECT metric, value FROM (
  SELECT 0 AS o, 'npi_total' AS metric, CAST((SELECT count(*) FROM dim_npi) AS VARCHAR) AS value
  UNION ALL SELECT 1, 'npi_type1', CAST((SELECT count(*) FROM dim_npi WHERE entity_type = '1') AS VARCHAR)
  UNION ALL SELECT 2, 'npi_type2', CAST((SELECT count(*) FROM dim_npi WHERE entity_type = '2') AS VARCHAR)
  UNION ALL SELECT 3, 'npi_with_tin', CAST((SELECT count(*) FROM dim_npi WHERE tin_status = 'present_unexpected') AS VARCHAR)
  UNION ALL SELECT 4, 'npi_tin_suppressed', CAST((SELECT count(*) FROM dim_npi WHERE tin_status = 'suppressed_unavail') AS VARCHAR)
  UNION ALL SELECT 5, 'taxonomy_edges', CAST((SELECT count(*) FROM bridge) AS VARCHAR)
  UNION ALL SELECT 6, 'reassignment_edges', CAST((SELECT count(*) FROM rel) AS VARCHAR)
  UNION ALL SELECT 7, 'ccn_total', CAST((SELECT count(*) FROM dim_ccn) AS VARCHAR)
  UNION ALL SELECT 8, 'ccn_npi_bridged', CAST((SELECT count(*) FROM best WHERE match_score >= 88) AS VARCHAR)
  UNION ALL SELECT 9, 'ccn_unbridged', CAST((SELECT count(*) FROM dim_ccn) - (SELECT count(*) FROM best WHERE match_score >= 88) AS VARCHAR)
  UNION ALL SELECT 10, 'GAP_tin_per_npi', 'NOT PUBLIC (confidential / <UNAVAIL>)'
  UNION ALL SELECT 11, 'GAP_claim_level_rendering_attending', 'NOT PUBLIC (claims are PHI)'
) ORDER BY o

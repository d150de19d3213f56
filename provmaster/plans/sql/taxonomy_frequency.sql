-- Per specialty code: providers, primary providers, rows.
WITH {shared}
SELECT taxonomy_code, count(DISTINCT npi) AS provider_count, count(DISTINCT npi) FILTER (WHERE is_primary) AS primary_providers,
  count(*) AS slot_rows FROM bridge GROUP BY taxonomy_code

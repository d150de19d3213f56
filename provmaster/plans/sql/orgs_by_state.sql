-- Organizations per state, largest first.
WITH {shared}
SELECT state, count(*) AS org_count FROM dim_npi WHERE entity_type = '2' GROUP BY state ORDER BY org_count DESC

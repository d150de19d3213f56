-- The master built from the merged snapshot.
WITH {shared},
slots AS (
  SELECT npi, unnest([code_1, code_2, code_3, code_4, code_5, code_6, code_7, code_8, code_9, code_10, code_11, code_12, code_13, code_14, code_15]) AS code,
    unnest([switch_1, switch_2, switch_3, switch_4, switch_5, switch_6, switch_7, switch_8, switch_9, switch_10, switch_11, switch_12, switch_13, switch_14, switch_15]) AS switch,
    unnest(range(1, 16)) AS slot
  FROM current_rows),
current_tax AS (
  SELECT npi, string_agg(code || CASE WHEN switch = 'Y' THEN '*' ELSE '' END, '; ' ORDER BY slot) AS codes,
    count(DISTINCT code) AS n
  FROM slots WHERE code IS NOT NULL GROUP BY npi)
SELECT master.* REPLACE (coalesce(t.codes, '') AS all_taxonomies, CAST(coalesce(t.n, 0) AS BIGINT) AS taxonomy_count)
FROM master LEFT JOIN current_tax t ON master.npi = t.npi

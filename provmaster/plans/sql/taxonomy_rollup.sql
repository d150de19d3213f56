-- Per npi, labels in slot order and the distinct code count.
WITH {shared}
SELECT npi, string_agg(taxonomy_code || CASE WHEN is_primary THEN '*' ELSE '' END, '; '
         ORDER BY slot, taxonomy_code || CASE WHEN is_primary THEN '*' ELSE '' END) AS all_taxonomies,
       count(DISTINCT taxonomy_code) AS taxonomy_count
FROM bridge GROUP BY npi

-- Npis on several registry rows.
WITH d AS (SELECT *, count(*) AS n FROM npi_registry GROUP BY ALL)
SELECT npi, sum(n) AS row_count, count(*) AS distinct_rows,
  array_to_string(list_sort(list_distinct(list(source_file))), '; ') AS source_files
FROM d GROUP BY npi HAVING sum(n) >= 2

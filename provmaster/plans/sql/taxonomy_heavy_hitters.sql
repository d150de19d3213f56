-- Specialty codes holding at least one percent of all taxonomy slot rows, counted exactly.
WITH {shared},
c AS (
  SELECT taxonomy_code, count(*) AS est_rows FROM bridge GROUP BY taxonomy_code)
SELECT taxonomy_code, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT count(*) FROM bridge)

-- Specialty profile of each billing organization's members.
WITH {shared},
m AS (
  SELECT DISTINCT bill_npi, ind_npi FROM rel WHERE bill_npi IS NOT NULL AND ind_npi IS NOT NULL),
s AS (
  SELECT m.bill_npi, d.primary_taxonomy AS spec FROM m LEFT JOIN dim_npi d ON d.npi = m.ind_npi),
c AS (
  SELECT bill_npi, spec, count(*) AS n FROM s GROUP BY ALL),
top AS (
  SELECT bill_npi, spec FROM (SELECT *, row_number() OVER (PARTITION BY bill_npi ORDER BY n DESC, spec) AS rn
          FROM c WHERE spec IS NOT NULL) WHERE rn = 1)
SELECT c.bill_npi, sum(n) AS members, count(c.spec) AS distinct_specialties, any_value(top.spec) AS top_specialty
FROM c LEFT JOIN top USING (bill_npi) GROUP BY c.bill_npi

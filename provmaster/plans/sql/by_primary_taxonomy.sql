-- Providers whose primary specialty is the build's most common one.
WITH {shared},
top AS (
  SELECT primary_taxonomy AS code FROM dim_npi WHERE primary_taxonomy IS NOT NULL
          GROUP BY primary_taxonomy ORDER BY count(*) DESC, primary_taxonomy LIMIT 1)
SELECT npi, org_name, city, state FROM master WHERE primary_taxonomy = (SELECT code FROM top)

-- Links by equal normalized names within zip5, smallest npi.
WITH {shared},
facs AS (
  SELECT ccn, name AS facility_name, zip5, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS f_norm FROM dim_ccn),
orgs AS (
  SELECT npi, org_name, zip5, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(org_name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS o_norm FROM dim_npi WHERE entity_type = '2'),
ex AS (
  SELECT facs.ccn, facs.facility_name, min(orgs.npi) AS npi FROM facs JOIN orgs ON facs.zip5 = orgs.zip5 AND facs.f_norm = orgs.o_norm
    WHERE facs.f_norm <> '' GROUP BY facs.ccn, facs.facility_name)
SELECT ccn, facility_name, npi, 100.0 AS match_score, 'name+zip5_exact' AS match_method FROM ex

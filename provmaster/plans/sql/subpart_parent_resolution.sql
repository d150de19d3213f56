-- Subparts resolved to a parent organization by legal name.
WITH {shared},
orgs AS (
  SELECT npi, parent_lbn, is_subpart, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(org_name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS own, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(parent_lbn, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS pn FROM dim_npi WHERE entity_type = '2')
SELECT s.npi, s.parent_lbn,
  (SELECT count(*) FROM orgs c WHERE c.own = s.pn AND s.pn <> '' AND c.npi <> s.npi) AS candidates,
  (SELECT min(c.npi) FROM orgs c WHERE c.own = s.pn AND s.pn <> '' AND c.npi <> s.npi) AS parent_npi
FROM orgs s WHERE s.is_subpart = 'Y'

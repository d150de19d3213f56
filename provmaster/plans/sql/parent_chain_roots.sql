-- Each organization with a parent, followed up to its top parent; cycles give NULL.
WITH RECURSIVE {shared},
orgs AS (
  SELECT npi, parent_lbn, is_subpart, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(org_name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS own, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(parent_lbn, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS pn FROM dim_npi WHERE entity_type = '2'),
parents AS (
  SELECT npi, parent_npi AS parent FROM (
SELECT s.npi, s.parent_lbn,
  (SELECT count(*) FROM orgs c WHERE c.own = s.pn AND s.pn <> '' AND c.npi <> s.npi) AS candidates,
  (SELECT min(c.npi) FROM orgs c WHERE c.own = s.pn AND s.pn <> '' AND c.npi <> s.npi) AS parent_npi
FROM orgs s WHERE s.is_subpart = 'Y')
  WHERE parent_npi IS NOT NULL),
walk(start, cur, depth, path) AS (
  SELECT npi, parent, 1, [npi] FROM parents
  UNION ALL
  SELECT w.start, l.parent, w.depth + 1, list_append(w.path, w.cur)
  FROM walk w JOIN parents l ON l.npi = w.cur
  WHERE NOT list_contains(w.path, w.cur)),
last AS (
  SELECT start, cur, depth FROM (
    SELECT *, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk) WHERE rn = 1)
SELECT start AS npi,
  CASE WHEN cur NOT IN (SELECT npi FROM parents) THEN cur END AS root_npi,
  CASE WHEN cur NOT IN (SELECT npi FROM parents) THEN CAST(depth AS BIGINT) END AS depth
FROM last

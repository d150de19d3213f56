-- Organizations, facilities and candidate pairs per zip5 block.
WITH {shared},
og AS (
  SELECT zip5, count(*) AS org_count FROM dim_npi WHERE entity_type = '2' GROUP BY zip5),
fg AS (
  SELECT zip5, count(*) AS facility_count, count(*) FILTER (WHERE array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') <> '') AS named FROM dim_ccn GROUP BY zip5)
SELECT coalesce(og.zip5, fg.zip5) AS zip5, coalesce(org_count, 0) AS org_count, coalesce(facility_count, 0) AS facility_count,
  coalesce(org_count, 0) * coalesce(named, 0) AS candidate_pairs
FROM og FULL JOIN fg ON og.zip5 = fg.zip5

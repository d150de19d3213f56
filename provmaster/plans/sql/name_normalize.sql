-- Each distinct organization, parent or facility name with its match form.
SELECT raw_name, array_to_string(list_filter(string_split(regexp_replace(upper(coalesce(raw_name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t)), ' ') AS match_name FROM (
  SELECT org_name AS raw_name FROM npi_registry UNION SELECT parent_lbn FROM npi_registry UNION SELECT FAC_NAME FROM facilities)
WHERE raw_name IS NOT NULL

-- Organizations eligible for matching with token-sorted names.
WITH {shared}
SELECT npi, org_name, zip5, array_to_string(list_sort(list_filter(string_split(regexp_replace(upper(coalesce(org_name, '')), '[^A-Z0-9 ]', ' ', 'g'), ' '), lambda t: t <> '' AND NOT list_contains(['INC','LLC','LLP','PC','PA','LTD','CO','THE','OF','AND','CORP','CORPORATION','GROUP','ASSOC','ASSOCIATES'], t))), ' ') AS match_name FROM dim_npi WHERE entity_type = '2'

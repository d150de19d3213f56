-- Facility and organization pairs at the same street line and city in one zip5.
WITH {shared}
SELECT f.ccn, f.name AS facility_name, o.npi, o.org_name, f.zip5
FROM dim_ccn f JOIN dim_npi o ON o.entity_type = '2' AND f.zip5 = o.zip5
  AND trim(regexp_replace(upper(f.addr), ' +', ' ', 'g')) = trim(regexp_replace(upper(o.addr1), ' +', ' ', 'g'))
  AND trim(regexp_replace(upper(f.city), ' +', ' ', 'g')) = trim(regexp_replace(upper(o.city), ' +', ' ', 'g'))

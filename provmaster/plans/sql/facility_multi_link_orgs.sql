-- Organizations that won two or more facilities.
WITH {shared}
SELECT b.npi, d.org_name, count(*) AS link_count FROM bridge_ccn b JOIN dim_npi d USING (npi) GROUP BY b.npi, d.org_name HAVING count(*) >= 2

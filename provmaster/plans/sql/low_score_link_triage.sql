-- Links scoring from 88 up to below 95.
WITH {shared}
SELECT ccn, facility_name, npi, org_name, match_score FROM best WHERE match_score >= 88 AND match_score < 95

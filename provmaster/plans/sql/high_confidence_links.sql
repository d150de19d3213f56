-- Links scoring 95 or more.
WITH {shared}
SELECT * FROM bridge_ccn WHERE match_score >= 95

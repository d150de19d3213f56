-- Best organization per facility at 88 or more.
WITH {shared}
SELECT ccn, npi, match_score FROM best WHERE match_score >= 88

-- Three best candidates per facility.
WITH {shared}
SELECT ccn, rank, npi, org_name, match_score FROM (
  SELECT ccn, CAST(row_number() OVER (PARTITION BY ccn ORDER BY match_score DESC, npi) AS INTEGER) AS rank, npi, org_name, match_score FROM pairs)
WHERE rank <= 3

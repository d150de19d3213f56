-- Linked facilities at every integer threshold from 80 to 100.
WITH {shared},
stats AS (
  SELECT ccn, max(match_score) AS best FROM pairs GROUP BY ccn)
SELECT CAST(t AS INTEGER) AS threshold, (SELECT count(*) FROM stats WHERE best >= t) AS linked_facilities
FROM range(80, 101) r(t) ORDER BY threshold

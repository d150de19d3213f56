-- Facilities without a link, for review.
WITH {shared},
stats AS (
  SELECT ccn, count(*) AS candidate_count, max(match_score) AS best_score FROM pairs GROUP BY ccn)
SELECT d.ccn, d.name, d.zip5, coalesce(s.candidate_count, 0) AS candidate_count, s.best_score
FROM dim_ccn d LEFT JOIN stats s USING (ccn) WHERE s.best_score IS NULL OR s.best_score < 88

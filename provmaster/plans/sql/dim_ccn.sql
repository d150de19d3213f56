-- One facility row per ccn, smallest name first, other columns breaking ties.
WITH {shared}
SELECT * FROM dim_ccn

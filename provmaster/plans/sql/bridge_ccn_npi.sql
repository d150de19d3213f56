-- Each facility's best organization in its zip5 block, kept at 88 or more.
WITH {shared}
SELECT * FROM bridge_ccn

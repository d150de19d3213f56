-- The master as read back from Parquet.
WITH {shared}
SELECT * FROM master

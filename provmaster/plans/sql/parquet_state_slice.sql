-- One-state organization slice of the master.
WITH {shared}
SELECT * FROM master WHERE state = 'IL' AND entity_type = '2'

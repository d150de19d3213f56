-- Master rows of active providers.
WITH {shared}
SELECT * FROM master WHERE entity_type IN ('1', '2')

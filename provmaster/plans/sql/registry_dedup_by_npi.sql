-- One whole registry row per npi, the latest.
WITH {shared}
SELECT npi, entity_type, replacement_npi, ein, org_name, last_name, first_name, addr1, city, state, zip, enumeration_date, last_update, deactivation_date, is_sole_prop, is_subpart, parent_lbn, code_1, switch_1, code_2, switch_2, code_3, switch_3, code_4, switch_4, code_5, switch_5, code_6, switch_6, code_7, switch_7, code_8, switch_8, code_9, switch_9, code_10, switch_10, code_11, switch_11, code_12, switch_12, code_13, switch_13, code_14, switch_14, code_15, switch_15, source_file FROM current_rows

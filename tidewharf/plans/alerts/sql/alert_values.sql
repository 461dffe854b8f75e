id, triggered_at, rule_name, refs, other_info, source_system_id, src_uniq_cd, row_cre_dt,
row_mod_dt, exclusion_flag

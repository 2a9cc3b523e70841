SELECT * EXCLUDE (is_lookup_flag, lookup_class) FROM (${classify_lookups})

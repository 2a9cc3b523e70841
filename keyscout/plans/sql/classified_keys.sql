WITH matches AS (${match_keys}) SELECT * FROM (${match_classes})

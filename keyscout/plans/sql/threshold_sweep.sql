WITH keys AS (${curated_keys})
SELECT cutoff::INT AS cutoff_percent, count(curated) AS flagged_keys, count(*) FILTER (curated) AS curated_flagged,
       curated_flagged / nullif(flagged_keys, 0) AS flag_precision,
       count(*) FILTER (curated) / (SELECT nullif(count(*), 0) FROM keys WHERE curated) AS flag_recall
FROM range(5, 101, 5) cutoffs (cutoff)
LEFT JOIN keys ON pk_size_class IN ('SMALL', 'MEDIUM') AND round(pk_lookup_score, 9) >= cutoff / 100
GROUP BY cutoff

-- Each primary key's scores with its flag and class, from the rows of `matches`.
SELECT *, pk_size_class IN ('SMALL', 'MEDIUM') AND pk_lookup_score >= 0.6 AS is_lookup_flag,
       CASE WHEN pk_size_class NOT IN ('SMALL', 'MEDIUM') OR pk_lookup_score < 0.5 THEN 'OTHER'
            WHEN pk_lookup_score < 0.75 THEN 'CANDIDATE' ELSE 'STRONG' END AS lookup_class
FROM (${match_scores})

SELECT database_name, count(*) AS targets, count(*) FILTER (any_enabled) AS enabled_targets, sum(feeds)::BIGINT AS feeds
FROM (${registry_targets}) GROUP BY ALL

WITH enabled_feeds AS (SELECT * FROM registry WHERE enabled)
SELECT * FROM (WITH registry AS (SELECT * FROM enabled_feeds) SELECT * FROM (${lookup_discovery_run}))

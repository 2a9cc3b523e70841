-- Each curated entry with the sorted set of names in its payload.
SELECT *, list_sort(list_distinct(
    [trim(piece, ' ') FOR piece IN string_split(data_to_add_into_pipeline, ',') IF trim(piece, ' ') <> '']
)) AS names
FROM relationships

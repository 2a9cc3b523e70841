-- Export and import must lose nothing.
SELECT * FROM relationships

-- Two databases, one of which holds a table.
SELECT namespace, table_count::BIGINT AS table_count
FROM (VALUES ('listing_raw', 1), ('listing_clean', 0)) AS listing(namespace, table_count)

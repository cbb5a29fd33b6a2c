-- A dropped table leaves the listing, while all its rows stay in its folder.
SELECT stage, stage = 'published' AS listed, (SELECT count(*) FROM city_temps) AS rows_in_folder
FROM (VALUES ('published'), ('dropped'), ('dropped_again')) AS stages(stage)

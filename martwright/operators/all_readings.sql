-- The export as it is.
SELECT * FROM city_temps

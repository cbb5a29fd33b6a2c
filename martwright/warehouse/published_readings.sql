-- The export as a published table holds it: whole and unchanged.
SELECT * FROM city_temps

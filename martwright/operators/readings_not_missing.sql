-- The rows whose temperature is neither null nor the marker.
SELECT * FROM city_temps WHERE avgtemperature <> -99

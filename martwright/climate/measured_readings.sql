-- The rows of the export with a usable temperature, whatever their date.
SELECT * FROM city_temps WHERE isfinite(avgtemperature) AND avgtemperature <> -99

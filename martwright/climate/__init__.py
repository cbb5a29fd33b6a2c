"""Climate statistics for cities, countries and regions, in degrees Fahrenheit.

``export`` is the raw temperature export, ``daily`` holds one value per city and day, and
``cities`` is the city lookup table, with one row per ``city_id``.
"""

"""Clean the raw temperature export into one validated value per city and day.

``export`` follows ``CITY_TEMPS_SCHEMA`` and has no primary key or data quality guarantees.
``daily`` is the output of :func:`martwright.quality.daily.daily_values`.
"""

"""Spatial analysis of cities and their neighbours.

``cities`` is the city registry, with ``city_id``, ``latitude`` and ``longitude``. A city whose
coordinates are missing or out of range has no location and no neighbours.
"""

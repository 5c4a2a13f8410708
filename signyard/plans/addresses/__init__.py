"""Reverse geocoding from geocoder responses, a persistent cache or a gazetteer."""

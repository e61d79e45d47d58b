"""Column expressions for geographic coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are in range. Catalogs contain swapped and mistyped coordinates."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def floor_to_grid(degrees: Column, spacing: int) -> Column:
    """Round a coordinate down to a multiple of ``spacing``."""
    whole_degrees = floor(degrees)
    return (whole_degrees - pmod(whole_degrees, lit(spacing))).cast("int")

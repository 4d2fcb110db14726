"""Column expressions for geographic coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    floor,
    radians,
    regexp_extract,
    sin,
    struct,
    substring_index,
    when,
)

from wellmart.functions.binding import let

EARTH_RADIUS_METRES = 6_371_000.0

_COORDINATES_PATTERN = r"\((-?[0-9]++\.[0-9]++, -?[0-9]++\.[0-9]++)\)"


def parse_position(text: Column) -> Column:
    """Parse the first ``(latitude, longitude)`` into a struct; null if absent or out of range."""

    def parse_coordinates(pair: Column) -> Column:
        latitude, longitude = (
            substring_index(pair, ", ", index).cast("double") for index in (1, -1)
        )
        position = struct(latitude.alias("latitude"), longitude.alias("longitude"))
        return when(pair != "", position)

    def null_if_out_of_range(position: Column) -> Column:
        is_valid = (F.abs(position["latitude"]) <= 90) & (
            F.abs(position["longitude"]) <= 180
        )
        return when(is_valid, position)

    return let(
        let(regexp_extract(text, _COORDINATES_PATTERN, 1), parse_coordinates),
        null_if_out_of_range,
    )


def floor_to_grid(degrees: Column, step: float) -> Column:
    """Round a coordinate down to a multiple of ``step``."""
    return floor(degrees / step) * step


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_METRES,
        "y": cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_METRES,
        "z": sin(lat_rad) * EARTH_RADIUS_METRES,
    }

"""Spherical geometry expressions.

Spatial searches use unit vectors, which need no special handling at the poles or the antimeridian.
The Euclidean (*chord*) distance between two vectors increases with their great-circle distance.
"""

from collections.abc import Iterable

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")

# Distances are compared at millimetre precision.
MM_PER_KM = 1_000_000

# Chord tolerance of about 6 mm. It exceeds the millimetre rounding plus any floating-point error,
# so a search that pads its bounds by this margin cannot miss a tie.
CHORD_MARGIN = 1e-9


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> str:
    """Check that latitude and longitude are in range; false, not null, if either is missing."""
    return f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)"


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, str]:
    """Convert latitude and longitude to unit vector components, keyed by axis name."""
    return {
        "x": f"(cos(radians({lat})) * cos(radians({lon})))",
        "y": f"(cos(radians({lat})) * sin(radians({lon})))",
        "z": f"sin(radians({lat}))",
    }


def vector_length(components: Iterable[str]) -> str:
    """Compute the Euclidean length of a vector."""
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def chord_to_km(chord: str) -> str:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return f"(2D * {EARTH_RADIUS_KM} * asin(least(({chord}) / 2, 1)))"


def km_to_chord(km: str) -> str:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return f"(2 * sin(({km}) / (2D * {EARTH_RADIUS_KM})))"


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Compute the haversine distance in km. Coordinates must be non-null and in degrees."""
    lat_term = f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    cos_product = f"cos(radians({lat})) * cos(radians({other_lat}))"
    return chord_to_km(f"2 * sqrt({lat_term} + {cos_product} * {lon_term})")


def round_distance_km(km: str) -> str:
    """Round a distance to the millimetre for tie detection, avoiding a costly decimal cast."""
    return f"(floor({km} * {MM_PER_KM} + 0.5) / {MM_PER_KM})"

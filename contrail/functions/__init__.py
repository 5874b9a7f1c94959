"""Column expressions: pure, JVM-side building blocks shared by every job."""

from contrail.functions.columns import (
    clean_hex,
    decimal_text,
    epoch_seconds,
    flight_type,
    haversine_km,
    integer_text,
    point,
    point_is_valid,
    position_present,
    same_values,
    zero_point,
)

__all__ = [
    "clean_hex",
    "decimal_text",
    "epoch_seconds",
    "flight_type",
    "haversine_km",
    "integer_text",
    "point",
    "point_is_valid",
    "position_present",
    "same_values",
    "zero_point",
]

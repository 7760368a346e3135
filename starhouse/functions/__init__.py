"""Column expressions shared by the operators; all are Spark built-ins composed inline."""
from starhouse.functions.geo import haversine_km
from starhouse.functions.numeric import round_half_away, round_half_even, to_scale
from starhouse.functions.text import blank_to_label, null_to_label, strip_spaces

__all__ = [
    "blank_to_label", "haversine_km", "null_to_label",
     "round_half_away", "round_half_even",
    "strip_spaces", "to_scale",
]

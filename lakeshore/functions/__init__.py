"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` (or a small DataFrame for generators) and
stays inside whole-stage code generation: no Python UDFs.
"""

from lakeshore.functions.casts import digits_to_number, lenient_int, strip_leading, to_double, to_float
from lakeshore.functions.dates import date_parts, date_spine, latest_date_per_day_pair
from lakeshore.functions.json import (
    decode_json,
    encode_json,
    json_array_elements,
    json_object_unreadable,
    string_field,
)
from lakeshore.functions.numbers import abs_ratio, hashed_int, round_quotient

__all__ = [
    "abs_ratio",
    "date_parts",
    "date_spine",
    "decode_json",
    "digits_to_number",
    "encode_json",
    "hashed_int",
    "json_array_elements",
    "json_object_unreadable",
    "latest_date_per_day_pair",
    "lenient_int",
    "round_quotient",
    "string_field",
    "strip_leading",
    "to_double",
    "to_float",
]

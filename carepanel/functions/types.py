"""Type inference and casting for string columns. Leading and trailing spaces are ignored."""

from carepanel.functions.sql import is_in
from carepanel.functions.text import matches

# Ordered from narrowest to widest.
SUPPORTED_TYPES = ("boolean", "int", "double", "string")

# Null and boolean literals as written by statistical software.
NULL_MARKER = "NA"
TRUE_LITERALS = ("T", "TRUE", "True", "true")
FALSE_LITERALS = ("F", "FALSE", "False", "false")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def try_cast_text(text: str, data_type: str) -> str:
    """Cast the text to one of ``SUPPORTED_TYPES``, returning null if the cast fails. ``int`` is 32-bit."""
    if data_type not in SUPPORTED_TYPES:
        raise ValueError(f"A type must be one of {SUPPORTED_TYPES}, not {data_type!r}.")
    is_true, is_false = (
        is_in(f"trim({text})", literals) for literals in (TRUE_LITERALS, FALSE_LITERALS)
    )
    as_double = f"try_cast({text} AS DOUBLE)"
    return {
        "boolean": f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END",
        "int": f"if({matches(text, _INTEGER_PATTERN)}, try_cast({text} AS INT), NULL)",
        "double": f"if({matches(text, _DECIMAL_PATTERN)} AND abs({as_double}) < double('Infinity'), {as_double}, NULL)",
        "string": text,
    }[data_type]


def infer_narrowest_type(text: str) -> str:
    """Build an aggregate that returns the first of ``SUPPORTED_TYPES`` that every non-null value can be cast to.

    Each value maps to a bitmask of compatible types, and the masks are combined with a bitwise AND. This is
    order-independent, so partial aggregation lets each task send just one integer per column.
    """
    type_bits = {name: 1 << position for position, name in enumerate(SUPPORTED_TYPES)}
    type_masks = {
        "boolean": type_bits["boolean"],
        "int": type_bits["int"] | type_bits["double"],
        "double": type_bits["double"],
    }
    mask_cases = " ".join(
        f"WHEN {try_cast_text(text, name)} IS NOT NULL THEN {mask}"
        for name, mask in type_masks.items()
    )
    common_mask = f"coalesce(bit_and(CASE WHEN {text} IS NULL THEN NULL {mask_cases} ELSE 0 END), -1)"
    type_cases = " ".join(
        f"WHEN ({common_mask} & {type_bits[name]}) != 0 THEN '{name}'"
        for name in type_masks
    )
    return f"CASE {type_cases} ELSE 'string' END"

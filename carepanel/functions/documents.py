"""Expressions for validating and parsing fetched JSON documents."""

from carepanel.functions.sql import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def is_valid_json(text: str) -> str:
    """Check whether the text is exactly one JSON value. Evaluates to null or false otherwise."""
    return f"json_array_length(concat('[', {text}, ', 0]')) = 2"


def parse_json_strict(text: str, schema: str) -> str:
    """Parse a document with a nested schema, returning null unless the entire text is one JSON value.

    ``from_json`` alone would return a partial result for a truncated download.
    """
    return f"from_json(if({is_valid_json(text)}, {text}, NULL), {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def parse_json_elements(elements: str, schema: str) -> str:
    """A list that was read as ``array<string>``, with each element read by the schema.

    Read in one go, a single element of another shape would void the whole list; this way it only voids itself.
    """
    return f"transform({elements}, element -> from_json(element, {literal(schema)}, {_STRICT_JSON_OPTIONS}))"

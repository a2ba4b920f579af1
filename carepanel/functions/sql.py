"""Helpers for rendering Python values as Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

LiteralValue = str | int | float


def literal(value: LiteralValue) -> str:
    """Render a value as a SQL literal, escaping ``${name}`` because Spark substitutes variables even in literals."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return repr(value)


def identifier(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def struct_of(names: Iterable[str]) -> str:
    """Combine the named columns into a struct."""
    return f"struct({', '.join(map(identifier, names))})"


def stable_id(*expressions: str) -> str:
    """Hash the expressions into a deterministic, non-negative bigint ID that is stable across task retries."""
    return f"shiftrightunsigned(xxhash64({', '.join(expressions)}), 1)"


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    """Check whether the expression equals any of the values."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def mapped(expression: str, mapping: Mapping[LiteralValue, LiteralValue]) -> str:
    """Look up the expression in the mapping, returning null if the key is missing."""
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"map({entries})[{expression}]"

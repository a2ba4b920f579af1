"""Expressions for parsing and formatting CSV records, and rules for matching header columns.

A rule is an expression over the array column ``header``. It evaluates to a 1-based column index,
or null if the file has no matching column.
"""

from carepanel.functions.sql import literal
from carepanel.functions.text import matches, replace_matches

_COMMA_AND_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_VALID_QUOTING_PATTERN = rf'\A(?:(?:{_UNCLOSED_QUOTED_FIELD}"|(?!")[^,]*+)(?:,|\z))*+\z'
_UNTERMINATED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}\z'
)


def split_raw_fields(record: str) -> str:
    """Split a record on commas outside double quotes, preserving each field's quoting."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {record}), {literal(_COMMA_AND_FIELD)}, 1)"
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def detect_quoting_error(record: str) -> str:
    """Return a record's quoting error, or null if it has none. Quotes inside an unquoted field are literal text."""
    return f"""CASE WHEN NOT contains({record}, '"') OR {matches(record, _VALID_QUOTING_PATTERN)} THEN NULL
        WHEN {matches(record, _UNTERMINATED_QUOTE_PATTERN)} THEN 'unclosed quote' ELSE 'text after a closing quote' END"""


def unquote_field(field: str) -> str:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes inside it."""
    inner_text = (
        f"""substring({field}, 2, length({field}) - if(endswith({field}, '"'), 2, 1))"""
    )
    return (
        f"""if(startswith({field}, '"'), replace({inner_text}, '""', '"'), {field})"""
    )


def split_fields(record: str) -> str:
    """Split a record into unquoted field values, without trimming or casting them."""
    return f"transform({split_raw_fields(record)}, field -> {unquote_field('field')})"


def strip_bom(line: str) -> str:
    """Remove the byte order mark (BOM), if any, from the first line of a file."""
    return replace_matches(line, r"^\x{FEFF}")


def quote_field(text: str) -> str:
    """Format a string as a CSV field, quoting and escaping it if needed."""
    needs_quotes = matches(text, r'[",\r\n]')
    return f"""if({needs_quotes}, '"' || replace({text}, '"', '""') || '"', {text})"""


def join_fields(fields: str) -> str:
    """Join an array of fields into a CSV record, quoting them where needed."""
    return f"array_join(transform({fields}, field -> {quote_field('field')}), ',')"


def match_column_by_name(*names: str) -> str:
    """Build a rule matching the first of ``names`` found in the header. Column names vary between vintages."""
    positions = ", ".join(
        f"nullif(array_position(header, {literal(name)}), 0)" for name in names
    )
    return f"int(coalesce({positions}))"


def match_column_by_affixes(prefix: str, suffix: str) -> str:
    """Build a rule matching the leftmost column with the given prefix and suffix, such as ``STP19CD``."""
    has_affixes = (
        f"startswith(name, {literal(prefix)}) AND endswith(name, {literal(suffix)})"
    )
    return f"int(nullif(array_position(transform(header, name -> {has_affixes}), true), 0))"

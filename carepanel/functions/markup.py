"""Expressions for extracting links and tables from HTML.

The patterns consume comments, scripts and tags whole, so markup inside them is never matched as
an element. Possessive quantifiers keep run time linear in page size and stack depth constant.
"""

import html
import html.entities
import json

from carepanel.functions.sql import literal
from carepanel.functions.text import extract_first_match, replace_matches

_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+"
_TAG = rf"</?[a-z]{_ATTRIBUTES}>?"
_NON_RENDERED_PATTERN = (
    r"<!(?=--).*?(?:-->|\z)|<script[\s>].*?(?=</script|\z)|<style[\s>].*?(?=</style|\z)"
)
_NON_ELEMENT_PATTERN = rf"{_NON_RENDERED_PATTERN}|<textarea[\s>].*?(?=</textarea|\z)|<title[\s>].*?(?=</title|\z)"
_TABLE_TAGS = "table|tbody|thead|tfoot|tr|td|th"

_CHAR_REF_OR_TEXT = "&#[0-9]++;?|&#[xX][0-9A-Fa-f]++;?|&[A-Za-z0-9]++[;=]?|&|[^&]++"
_NAMED_ENTITIES = {
    f"&{name}": characters for name, characters in html.entities.html5.items()
}
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted(
        (name for name in _NAMED_ENTITIES if not name.endswith(";")),
        key=len,
        reverse=True,
    )
)
# Numeric references that don't decode to their own code point: controls, the Windows-1252 range and noncharacters.
_REMAPPED_CODE_POINTS = {
    code_point: html.unescape(f"&#{code_point};")
    for code_point in (*range(0xA0), *range(0xFDD0, 0xFDF0))
    if html.unescape(f"&#{code_point};") != chr(code_point)
}


def _extract_elements(markup: str, tag_pattern: str, ended_by: str) -> str:
    """Extract the HTML of each matching element, from its start tag up to the next tag matching ``ended_by``."""
    content = (
        rf"(?:[^<]++|{_NON_ELEMENT_PATTERN}|(?!</?(?:{ended_by})[\s/>])(?:{_TAG}|<))*+"
    )
    pattern = rf"(?is){_NON_ELEMENT_PATTERN}|(<{tag_pattern}(?=[\s/>]){_ATTRIBUTES}>{content})|{_TAG}"
    return f"array_remove(regexp_extract_all({markup}, {literal(pattern)}, 1), '')"


def _map_lookup(key: str, mapping: dict) -> str:
    return f"from_json({literal(json.dumps(mapping, ensure_ascii=False))}, 'map<string, string>')[{key}]"


def _decode_numeric_reference(reference: str) -> str:
    digits = f"'0' || ltrim('0', btrim({reference}, '&#xX;'))"
    code_point = f"if(length({digits}) > 8, NULL, conv({digits}, if(contains(lower({reference}), 'x'), 16, 10), 10))"
    character = f"""CASE
        WHEN point IS NULL OR point > {0x10FFFF} OR point BETWEEN {0xD800} AND {0xDFFF} THEN '\ufffd'
        WHEN point % {0x10000} >= {0xFFFE} THEN ''
        ELSE coalesce({_map_lookup("string(point)", _REMAPPED_CODE_POINTS)}, decode(unhex(lpad(hex(point), 8, '0')), 'UTF-32'))
        END"""
    return f"transform(array(int({code_point})), point -> {character})[0]"


def unescape_html(text: str, in_attribute: bool = False) -> str:
    """Decode character references such as ``&amp;``, ``&#233;`` and ``&eacute`` following HTML5 rules.

    In an attribute, a named reference without a semicolon is left unchanged when followed by a letter,
    digit or ``=``, as in ``?a=1&copy=2``.
    """
    entity_name = (
        "piece"
        if in_attribute
        else f"regexp_extract(piece, '^(?:{_LEGACY_ENTITY_PATTERN})', 0)"
    )
    candidates = f"transform(array(piece, {entity_name}), name -> {_map_lookup('name', _NAMED_ENTITIES)} || substr(piece, len(name) + 1))"
    decoded = f"""CASE
        WHEN NOT startswith(piece, '&') THEN piece
        WHEN startswith(piece, '&#') THEN {_decode_numeric_reference("piece")}
        ELSE array_compact({candidates} || array(piece))[0] END"""
    return f"array_join(transform(regexp_extract_all({text}, '{_CHAR_REF_OR_TEXT}', 0), piece -> {decoded}), '')"


def extract_anchors(page: str) -> str:
    """Extract a page's ``a`` elements in document order."""
    return _extract_elements(page, "a", ended_by="a")


def extract_table_fragments(page: str) -> str:
    """Extract each structural table tag (start or end), along with the content up to the next such tag."""
    return _extract_elements(page, f"/?(?:{_TABLE_TAGS})", ended_by=_TABLE_TAGS)


def extract_tag_name(markup: str) -> str:
    """Extract the lowercase name of the leading tag, including the slash for an end tag."""
    return f"lower({extract_first_match(markup, '^<(/?[A-Za-z]+)', 1)})"


def extract_attribute(element: str, name: str) -> str:
    """Extract the decoded value of an element's attribute, or null if it is absent."""
    other_attribute = (
        rf"[\s/]*+(?!{name}[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+{_ATTRIBUTE_VALUE})?"
    )
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?i)^<[^\s/>]++(?:{other_attribute})*+[\s/]*+{name}(?:\s*+=\s*+{value_pattern})?"
    return unescape_html(
        f"get(regexp_extract_all({element}, {literal(pattern)}, 1), 0)",
        in_attribute=True,
    )


def extract_inner_text(element: str) -> str:
    """Extract an element's decoded text, stripping tags and preserving whitespace."""
    return unescape_html(
        replace_matches(element, f"(?is){_NON_RENDERED_PATTERN}|{_TAG}")
    )

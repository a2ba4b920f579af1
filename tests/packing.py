"""Helpers that build ZIP archives and XLSX workbooks for the decoder tests."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Styles 1 and 2 are date formats. Style 3 is numeric: date format characters appear only in its colour and quoted unit.
STYLES_XML = f"""<styleSheet {SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="mmm\\-yy"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_STORED
) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build a workbook from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    parts = {
        f"worksheets/sheet{len(sheets) - index}.xml": name
        for index, name in enumerate(sheets)
    }
    targets = {
        **dict.fromkeys(parts, "worksheet"),
        "/xl/styles.xml": "styles",
        "sharedStrings.xml": "sharedStrings",
    }
    relationships = (
        f'<Relationship Id="to {part}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
        for part, rel_type in targets.items()
    )
    sheet_elements = (
        f'<sheet name={quoteattr(name)} sheetId="9" r:id="to {part}"/>'
        for part, name in parts.items()
    )
    return make_zip(
        {
            "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
            "xl/styles.xml": STYLES_XML,
            "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
            **{
                f"xl/{part}": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>"
                for part, name in parts.items()
            },
        }
    )


def _column_letters(col_no: int) -> str:
    return (
        _column_letters((col_no - 1) // 26) + chr(ord("A") + (col_no - 1) % 26)
        if col_no
        else ""
    )


def make_workbook_from_cells(cells: Iterable[dict]) -> bytes:
    """Build a workbook from rows of the ``sheet_cells`` table."""
    sheets = defaultdict(lambda: defaultdict(str))
    shared_strings = []
    for cell in sorted(
        cells, key=lambda cell: (cell["sheet_no"], cell["row_no"], cell["col_no"])
    ):
        match cell["data_type"]:
            case "character":
                shared_strings.append(f"<t>{escape(cell['chr'], {'\r': '&#13;'})}</t>")
                value_xml = f't="s"><v>{len(shared_strings) - 1}</v>'
            case "date":
                value_xml = f's="1"><v>{(cell["dt"] - date(1899, 12, 30)).days}</v>'
            case "logical":
                value_xml = f't="b"><v>{int(cell["content"] == "TRUE")}</v>'
            case "blank":
                value_xml = ">"
            case data_type:
                value_xml = f't="{data_type[0]}"><v>{cell["content"]}</v>'
        sheets[cell["sheet"]][
            cell["row_no"]
        ] += f'<c r="{_column_letters(cell["col_no"])}{cell["row_no"]}" {value_xml}</c>'
    xml_by_sheet = {
        name: "".join(f'<row r="{row_no}">{row}</row>' for row_no, row in rows.items())
        for name, rows in sheets.items()
    }
    return make_workbook(xml_by_sheet, shared_strings)

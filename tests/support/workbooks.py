"""Helpers for building XLSX workbooks for round-trip tests of the workbook reader."""

from collections.abc import Mapping, Sequence
from datetime import datetime, time
from io import BytesIO
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Cell styles 0 to 5: general, datetime, time, custom date, quoted unit suffix, colour code.
_STYLES = f"""<styleSheet xmlns="{_MAIN_NS}"><numFmts>
    <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
    <numFmt numFmtId="165" formatCode="0.0&quot; mL&quot;"/>
    <numFmt numFmtId="166" formatCode="[Red]0.00\\m"/>
    </numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>
    <xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="21"/>
    <xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
    </cellXfs></styleSheet>"""


class RawCell(str):
    """A cell's XML from its attributes on, such as ``t="e"><v>#REF!</v>``."""


def column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'
    )


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    *,
    inline_text: bool = False,
    from_1904: bool = False,
    replaced_parts: Mapping[str, str | None] | None = None,
) -> bytes:
    """Build an XLSX workbook from rows of Python values, omitting cells that are None."""
    shared_strings: dict[str, int] = {}
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def serialize_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, datetime):
            return f's="1"><v>{(value - epoch).total_seconds() / 86400!r}</v>'
        if isinstance(value, time):
            seconds = value.hour * 3600 + value.minute * 60 + value.second
            return f's="2"><v>{seconds / 86400!r}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        if inline_text:
            return f't="inlineStr"><is><t>{escape(value)}</t></is>'
        return f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'

    def serialize_row(row_no: int, row: Sequence) -> str:
        cells = "".join(
            f'<c r="{column_letters(column_no)}{row_no}" {serialize_cell(value)}</c>'
            for column_no, value in enumerate(row, start=1)
            if value is not None
        )
        return f'<row r="{row_no}">{cells}</row>' if row else ""

    # Number the parts in reverse so the reader must resolve sheets through the relationships.
    sheet_parts = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    parts = {}
    for part, rows in zip(sheet_parts, sheets.values()):
        xml = "".join(
            serialize_row(row_no, row) for row_no, row in enumerate(rows, start=1)
        )
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    strings_xml = "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    parts |= {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
            <workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            *(("worksheet", part) for part in sheet_parts),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": _STYLES,
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>',
        **(replaced_parts or {}),
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            if text is not None:
                archive.writestr(name, text)
    return buffer.getvalue()

"""Parse an Office Open XML workbook inside a Spark task.

Spark has no built-in data source for this format. The module imports only the standard library,
so it can be serialized with the task to executors that do not have this package installed.
"""

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache, partial
from io import BytesIO
from string import ascii_uppercase, digits
from xml.etree import ElementTree
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

# Exceptions raised when parsing a truncated, encrypted, malformed or non-XLSX file.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    OverflowError,
    RuntimeError,
    ValueError,
    zlib.error,
)

# IDs of the built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_PLACEHOLDER = re.compile("[ymdhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-F]|005F)_")
_LAST_COLUMN = 16_384
_BYTES_PER_CHUNK = 2**16
_SECONDS_PER_DAY = 86_400

Row = tuple[int, list[str | None], list[str | None]]


class Workbook:
    """XLSX workbook reader. Methods raise one of `CORRUPT_FILE_ERRORS` if the file is corrupt."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(BytesIO(content))
        if {part.compress_type for part in self._archive.infolist()} - {
            ZIP_STORED,
            ZIP_DEFLATED,
        }:
            raise BadZipFile("a part is compressed in a way that workbooks do not use")
        main_part = dict(self._relations("").values())["officeDocument"]
        root = self._parse(main_part)
        self._ns = root.tag.removesuffix("workbook")
        relations = self._relations(main_part)
        self.sheets = {
            sheet.attrib["name"]: relations[value][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        if not self.sheets:
            raise ValueError("the document has no sheets")

        parts = dict(relations.values())
        strings = (
            self._parse(parts["sharedStrings"]) if "sharedStrings" in parts else []
        )
        self._strings = [self._text(item) for item in strings]
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else ()
        )
        from_1904 = any(
            setting.get("date1904") in ("1", "true")
            for setting in root.iterfind("{*}workbookPr")
        )
        # Cache conversions: a specimen's tubes share dates and times, and rows share column letters.
        self._moment = lru_cache(4096)(partial(_moment, from_1904=from_1904))
        self._column_number = lru_cache(_LAST_COLUMN)(_column_number)

    def rows(self, sheet: str) -> Iterator[Row]:
        """Yield the row number, cell types and cell values of each non-empty row."""
        row_no = 0
        for row in self._row_elements(self.sheets[sheet]):
            cell_types = []
            values = []
            column = 0
            address = None
            for cell in row.findall(self._ns + "c"):
                address = cell.get("r")
                column = (
                    self._column_number(address.rstrip(digits))
                    if address
                    else column + 1
                )
                cell_type, value = self._value(cell)
                if value:
                    while len(values) < column:
                        cell_types.append(None)
                        values.append(None)
                    cell_types[column - 1], values[column - 1] = cell_type, value
            row_no = int(
                address.lstrip(ascii_uppercase) if address else row.get("r", row_no + 1)
            )
            if values:
                yield row_no, cell_types, values

    def _row_elements(self, part: str) -> Iterator[ElementTree.Element]:
        """Parse a sheet incrementally, releasing rows from memory after they are yielded."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as xml:
            while chunk := xml.read(_BYTES_PER_CHUNK):
                parser.feed(chunk)
                for rows in document.findall(f"*/{self._ns}sheetData"):
                    yield from rows[:-1]
                    del rows[:-1]
        parser.close()
        yield from document.findall(f"*/{self._ns}sheetData/*")

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _find_date_styles(self, part: str) -> set[int]:
        styles = self._parse(part)
        is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_LITERALS.sub("", num_fmt.attrib["formatCode"])
            is_date_format[int(num_fmt.attrib["numFmtId"])] = _DATE_PLACEHOLDER.search(
                placeholders
            )
        return {
            index
            for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _text(self, item: ElementTree.Element) -> str:
        text = item.findtext(self._ns + "t", "")
        for run in item.findall(self._ns + "r"):
            text += run.findtext(self._ns + "t", "")
        if "_x" in text:
            return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        return text

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, str | None]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self._ns + "v")
        if cell_type == "inlineStr":
            return "text", "".join(map(self._text, cell.findall(self._ns + "is")))
        if not raw_value or cell_type == "e":
            return None, None
        if cell_type == "s":
            return "text", self._strings[int(raw_value)]
        if cell_type == "str":
            return "text", raw_value
        if cell_type == "b":
            return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return "date", f"{datetime.fromisoformat(raw_value):%Y-%m-%d %H:%M:%S}"
        if int(cell.get("s", 0)) in self._date_styles:
            return self._moment(raw_value)
        return "number", raw_value


def _moment(stored: str, from_1904: bool) -> tuple[str, str]:
    days = float(stored)
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        dt = epoch + timedelta(0, (days * _SECONDS_PER_DAY + 0.5) // 1)
    except (OverflowError, ValueError):
        # An ID entered in a date column can exceed the date range; the file is still valid.
        return "number", stored
    return ("time", dt.time().isoformat()) if days < 1 else ("date", dt.isoformat(" "))


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index, e.g. ``A`` to 1 and ``AB`` to 28."""
    column = 0
    for letter in letters:
        column = column * 26 + ascii_uppercase.index(letter) + 1
    if not 1 <= column <= _LAST_COLUMN:
        raise ValueError(f"no sheet has a column {letters!r}")
    return column

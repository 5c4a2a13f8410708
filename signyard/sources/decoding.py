"""Decode an uploaded file's bytes into rows of string cells.

Spark's CSV reader applies one header and one encoding to a whole scan and Spark has no workbook
reader, so this step runs in Python. All downstream steps use column expressions. Rows are
yielded one at a time, as a large file would not fit in memory as Python objects.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.parsers import expat

# (row number, cells) pairs. Row 0 is the header; data rows start at 1.
Rows = Iterable[tuple[int, list[str]]]

WORKBOOK_SUFFIXES = (".xlsx", ".xls")
MAX_WORKBOOK_COLUMNS = 16_384
# XML up to this size is parsed in one call to avoid the overhead of a Python event per element.
WHOLE_XML_BYTES = 1 << 20
# Supported CSV encodings mapped to their codecs, in detection order.
CODECS = {"utf-8": "utf-8-sig", "cp1252": "cp1252"}

# Error messages for unreadable files.
ENCODING_ERROR = "neither UTF-8 nor Windows-1252"
UNCLOSED_QUOTE_ERROR = "ends inside quotes"
TOO_MANY_CELLS_ERROR = "a record has more cells than the header"
MISSING_HEADER_ERROR = "no header row"
CORRUPT_WORKBOOK_ERROR = "not a complete workbook"

# Lone surrogates cannot occur in decoded text, so they are safe to use as sentinels.
_END, _BARE_RETURN = "\ud800", "\ud801"
_COLUMN_NUMBER_BY_LETTER = {
    letter: number for number, letter in enumerate(ascii_uppercase, start=1)
}


class UnreadableFileError(ValueError):
    """Raised when a file cannot be parsed as a table. The message gives the reason."""


def decode(
    filename: str, content: bytes, encodings: Iterable[str] = CODECS
) -> tuple[str, Rows]:
    """Return the file's detected encoding or format ('utf-8', 'cp1252' or 'xlsx') and its rows.

    Rows are parsed lazily, so ``UnreadableFileError`` may be raised even after the last row.
    """
    if filename.lower().endswith(WORKBOOK_SUFFIXES):
        return "xlsx", _parse_workbook_rows(content)
    for encoding in encodings:
        if is_encoded_in(content, encoding):
            return encoding, _parse_csv_rows(content, CODECS[encoding])
    raise UnreadableFileError(ENCODING_ERROR)


def is_encoded_in(content: bytes, encoding: str) -> bool:
    try:
        content.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def parse_csv_records(content: bytes, codec: str) -> Iterator[list[str]]:
    """Yield the cells of each CSV record.

    Sentinels work around ``csv.reader`` ending a record at a bare carriage return and silently
    accepting an unclosed quote at EOF.
    """
    csv.field_size_limit(2**31 - 1)
    lines = io.TextIOWrapper(io.BytesIO(content), codec, newline="\n")
    has_bare_returns = content.count(b"\r") > content.count(b"\r\n")
    if has_bare_returns:
        lines = (re.sub(r"\r(?!\n)", _BARE_RETURN, line) for line in lines)

    for cells in filter(None, csv.reader(chain(lines, ["\n", _END]))):
        if cells == [_END]:
            return
        yield (
            [cell.replace(_BARE_RETURN, "\r") for cell in cells]
            if has_bare_returns
            else cells
        )
    raise UnreadableFileError(UNCLOSED_QUOTE_ERROR)


@contextmanager
def refusing_damage() -> Iterator[None]:
    """Re-raise errors from a corrupt workbook as ``UnreadableFileError``."""
    parse_errors = (
        zipfile.BadZipFile,
        zlib.error,
        ElementTree.ParseError,
        expat.ExpatError,
    )
    try:
        yield
    except (
        *parse_errors,
        EOFError,
        OSError,
        LookupError,
        RuntimeError,
        ValueError,
    ) as error:
        raise UnreadableFileError(CORRUPT_WORKBOOK_ERROR) from error


def find_first_sheet_members(archive: zipfile.ZipFile) -> dict[str, str]:
    """Return the ZIP members for the first sheet and any shared strings, keyed by element tag."""
    workbook_member = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_member)
    first_sheet = ElementTree.fromstring(archive.read(workbook_member)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    [sheet_member] = (
        relationships[rel_id]
        for name, rel_id in first_sheet.attrib.items()
        if name.endswith("}id")
    )
    return {"row": sheet_member} | (
        {"si": relationships["sharedStrings"]}
        if "sharedStrings" in relationships
        else {}
    )


def parse_sheet_rows(
    rows: Iterable[ElementTree.Element],
) -> Iterator[tuple[int, bool, list[str | int]]]:
    """Yield ``(row_no, is_relative, cells)`` per row. Cells are strings or shared string indexes.

    ``is_relative`` is true until a row with an explicit row number is seen.
    """
    row_no, is_relative = 0, True
    for row in rows:
        row_no = _parse_whole_number(row.get("r", row_no + 1))
        is_relative = is_relative and "r" not in row.attrib
        cells, column_no = [], 0
        for cell in row:
            if cell.tag.endswith("}c") or cell.tag == "c":
                letters = cell.get("r", "").rstrip("0123456789")
                column_no = (
                    _COLUMN_NUMBER_BY_LETTER.get(letters)
                    or _parse_column_number(letters)
                    or column_no + 1
                )
                while len(cells) < column_no:
                    cells.append("")
                cells[column_no - 1] = _parse_cell_value(cell)
        yield row_no, is_relative, cells


def iter_elements_by_tag(
    tag: str, events: Iterable[tuple]
) -> Iterator[ElementTree.Element]:
    """Yield fully parsed elements with the given tag, clearing each after it is consumed."""
    for _, element in events:
        if element.tag.endswith("}" + tag):
            yield element
            element.clear()


def extract_rich_text(element: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    if len(element) == 1 and element[0].tag.endswith("}t"):
        return element[0].text or ""
    return "".join(
        extract_rich_text(child) if child.tag.endswith("}r") else child.text or ""
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _parse_csv_rows(content: bytes, codec: str) -> Rows:
    header_width = None
    for row_no, cells in enumerate(parse_csv_records(content, codec)):
        header_width = header_width or len(cells)
        if len(cells) > header_width:
            raise UnreadableFileError(TOO_MANY_CELLS_ERROR)
        yield row_no, cells


def _parse_workbook_rows(content: bytes) -> Rows:
    with refusing_damage(), zipfile.ZipFile(io.BytesIO(content)) as archive:
        members, shared_strings = find_first_sheet_members(archive), []
        if "si" in members:
            shared_strings = [
                extract_rich_text(element)
                for element in _iter_member_elements(archive, members["si"], "si")
            ]
        for row_no, _, cells in parse_sheet_rows(
            _iter_member_elements(archive, members["row"], "row")
        ):
            if cells:
                yield row_no - 1, [
                    cell if isinstance(cell, str) else shared_strings[cell]
                    for cell in cells
                ]


def _read_relationships(archive: zipfile.ZipFile, part_name: str) -> dict[str, str]:
    """Return a package part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_name)
    targets = {}
    for rel in _iter_member_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return targets


def _iter_member_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        if archive.getinfo(member).file_size > WHOLE_XML_BYTES:
            yield from iter_elements_by_tag(tag, ElementTree.iterparse(stream))
        else:
            root = ElementTree.fromstring(stream.read(WHOLE_XML_BYTES))
            tag_suffix = "}" + tag
            yield from [
                element for element in root.iter() if element.tag.endswith(tag_suffix)
            ]


def _parse_whole_number(text: str | int) -> int:
    if not 0 <= (number := int(text)) < 1 << 32:
        raise ValueError(f"out of range: {text}")
    return number


def _parse_column_number(letters: str) -> int:
    column_no = 0
    for letter in letters.upper():
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 0 <= column_no <= MAX_WORKBOOK_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return column_no


def _parse_cell_value(cell: ElementTree.Element) -> str | int:
    for child in cell:
        if child.tag.endswith("}v") and (text := child.text):
            return _parse_whole_number(text) if cell.get("t") == "s" else text
        if child.tag.endswith("}is"):
            return extract_rich_text(child)
    return ""

"""Vendor file builders and a slow, pure-Python reference parser for validating the Spark jobs."""

import io
import json
import math
import re
import zipfile
from dataclasses import dataclass
from xml.dom import minidom
from xml.sax.saxutils import escape

from signyard.sources.vendor_files import MISSING_TOKENS
from tests.support import minutes_after_start

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_PACKAGE_XMLNS = f'xmlns="{_OOXML_BASE_URI}/package/2006/relationships"'
_RELATIONSHIPS_URI = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"


def make_vendor_file(
    file_id: int, content: bytes | str, spec: object = None, **overrides
) -> dict:
    return {
        "file_id": file_id,
        "vendor_id": 1,
        "original_filename": f"file{file_id}.csv",
        "uploaded_at": minutes_after_start(file_id),
        "content": content.encode() if isinstance(content, str) else content,
        "mapping_spec": json.dumps(spec) if isinstance(spec, dict) else spec,
        **overrides,
    }


def build_sheet_xml(rows: list[list[str]]) -> str:
    """Build worksheet row XML using inline strings. Supports up to 26 columns."""
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{chr(65 + index)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for index, text in enumerate(cells)
            if text
        )
        + "</row>"
        for row_no, cells in enumerate(rows, start=1)
    )


def workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is stored as sheet2.xml."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_URI}/{kind}" Target="{target}"/>'
            for index, (kind, target) in enumerate(targets)
        )
        return f"<Relationships {_PACKAGE_XMLNS}>{entries}</Relationships>"

    def build_worksheet(sheet_data: str) -> str:
        return (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"
        )

    sheets_xml = '<sheets><sheet name="Sites" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets>'
    members = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_worksheet(
            build_sheet_xml([["note"], ["not a site"]])
        ),
        "xl/worksheets/sheet2.xml": build_worksheet(rows_xml),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


@dataclass
class Sheet:
    read_as: str
    headers: list[str]
    records: dict[int, dict[int, str]]

    def columns(self, names: list[str]) -> dict[str, int]:
        """Map each name to the 1-based column index of its first occurrence."""
        return {name: names.index(name) + 1 for name in names}


def read(file: dict) -> Sheet | None:
    """Return the file's non-missing cells by row and column, or None if it is unreadable."""
    try:
        if file["original_filename"].lower().endswith((".xlsx", ".xls")):
            read_as, rows = "xlsx", _parse_workbook_rows(file["content"])
        else:
            read_as, rows = _parse_csv_rows(file["content"])
        header = rows.pop(0)
    except (ValueError, KeyError, zipfile.BadZipFile):
        return None
    records = {
        row_no: {
            column: text for column, text in cells.items() if text not in MISSING_TOKENS
        }
        for row_no, cells in rows.items()
    }
    headers = [header.get(column + 1, "").strip() for column in range(max(header))]
    return Sheet(
        read_as, headers, {row_no: cells for row_no, cells in records.items() if cells}
    )


def _parse_csv_rows(content: bytes) -> tuple[str, dict[int, dict[int, str]]]:
    try:
        encoding, text = "utf-8", content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        encoding, text = "cp1252", content.decode("cp1252")
    cell_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|(?!"))(.*?)(,|\r?\n|\Z)', re.DOTALL
    )
    rows, cells, offset = [], [], 0
    while offset < len(text) or cells:
        if not (match := cell_pattern.match(text, offset)):
            raise ValueError("open quote")
        quoted, unquoted, delimiter = match.groups()
        is_empty_line = not cells and match[0] == delimiter != ","
        if not is_empty_line:
            cells.append((quoted or "").replace('""', '"') + unquoted)
        if cells and delimiter != ",":
            rows.append(dict(enumerate(cells, start=1)))
            cells = []
        offset = match.end()
    if any(len(row) > len(rows[0]) for row in rows):
        raise ValueError("overlong record")
    return encoding, dict(enumerate(rows))


def _parse_workbook_rows(content: bytes) -> dict[int, dict[int, str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(member: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        parts = element.getElementsByTagName(tag)
        return "".join(node.data for part in parts for node in part.childNodes)

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    strings = [get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")]
    rows: dict[int, dict[int, str]] = {}
    for cell in read_elements(first_sheet_path.removeprefix("/xl/"), "c"):
        letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        column = sum(
            26**power * (ord(letter) - 64) for power, letter in enumerate(letters[::-1])
        )
        value = get_text(cell, "v") + get_text(cell, "t")
        is_shared = cell.getAttribute("t") == "s"
        rows.setdefault(int(row_no) - 1, {})[column] = (
            strings[int(value)] if is_shared else value
        )
    return rows


def parse_mapping_spec(file: dict) -> dict | None:
    try:
        spec = json.loads(file["mapping_spec"])
    except (TypeError, ValueError):
        return None
    if not isinstance(spec, dict):
        return None
    return {name: spec.get(name) or {} for name in ("rename_mapping", "static_mapping")}


def get_applicable_renames(file: dict) -> dict[str, str]:
    sheet, spec = read(file), parse_mapping_spec(file)
    if not sheet or not spec:
        return {}
    return {
        old: new for old, new in spec["rename_mapping"].items() if old in sheet.headers
    }


def mapped_fields(file: dict) -> set[str]:
    if not read(file) or not parse_mapping_spec(file):
        return set()
    return {
        *get_applicable_renames(file).values(),
        *parse_mapping_spec(file)["static_mapping"],
    }


def get_mapped_records(file: dict) -> dict[int, dict[str, str | None]] | None:
    """Return the records with the column mapping applied, or None if the file cannot be mapped."""
    sheet = read(file)
    spec = parse_mapping_spec(file)
    renames = get_applicable_renames(file)
    if not sheet or not spec or len(set(renames.values())) < len(renames):
        return None
    source_columns = sheet.columns(sheet.headers)
    mapped_columns = {
        name: index for name, index in source_columns.items() if name not in renames
    }
    mapped_columns |= {new: source_columns[old] for old, new in renames.items()}
    return {
        row_no: {name: cells.get(index) for name, index in mapped_columns.items()}
        | spec["static_mapping"]
        for row_no, cells in sheet.records.items()
    }


def number(text: str | None) -> float | None:
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip(), re.A
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None

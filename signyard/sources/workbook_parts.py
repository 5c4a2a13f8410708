"""Parse large workbooks in parallel, with no task loading the full sheet or shared string table.

Deflate streams are not splittable, so one task streams through each workbook and splits its XML
into fragments at row and string boundaries. The fragments are parsed independently, and the shared
strings become a lookup table that is joined to each run of rows.
"""

import uuid
import zipfile
from collections.abc import Iterator
from functools import partial
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.sources import decoding
from signyard.sources.folders import Folder, resolve_file_system, flat_map_jobs
from signyard.sources.pieces import open_file
from signyard.sources.runs import (
    PART_KEYS,
    with_running_counter,
    split_into_runs,
    build_run_schema,
)
from signyard.sources.workspace import materialize, create_scratch_folder

_FRAGMENT_SCHEMA = (
    "file_id long, tag string, part_no long, path string, unreadable string"
)
_SHARED_STRING_SCHEMA = "file_id long, part_no long, place long, text string"
# Cells are dictionary-encoded per run: codes 0, 1, ... index ``own`` and -1, -2, ... index ``shared``.
_ENCODED_RUN_SCHEMA = (
    f"{build_run_schema('int')}, own array<string>, shared array<long>"
)
_RUN_KEYS = [*PART_KEYS, "run_no"]
_FEED_BYTES = 1 << 16


def workbook_runs(files: DataFrame, uri: str, fragment_bytes: int) -> DataFrame:
    """Parse each workbook's first sheet into runs, reading ``path`` on the file system of ``uri``."""
    scratch = Folder(
        files.sparkSession, create_scratch_folder(files.sparkSession, "fragments")
    ).uri()
    split_workbook = partial(_split_workbook, uri, scratch, fragment_bytes)
    fragments = materialize(
        flat_map_jobs(files.select("file_id", "path"), split_workbook, _FRAGMENT_SCHEMA)
    )
    shared_strings, encoded_runs = (
        materialize(
            flat_map_jobs(
                fragments.filter(F.col("tag") == tag), partial(parse, scratch), schema
            )
        )
        for tag, parse, schema in [
            ("si", _parse_shared_strings, _SHARED_STRING_SCHEMA),
            ("row", _parse_encoded_runs, _ENCODED_RUN_SCHEMA),
        ]
    )
    cells = "transform(r.cells, code -> if(code >= 0, own[code], get(texts, -1 - code))) AS cells"
    has_unresolved_strings = F.array_size("shared") > F.zeroifnull(
        F.array_size("texts")
    )
    decoded_columns = {
        "rows": F.expr(f"transform(rows, r -> (r.number, r.is_relative, {cells}))"),
        "unreadable": F.when(
            has_unresolved_strings, decoding.CORRUPT_WORKBOOK_ERROR
        ).otherwise(F.col("unreadable")),
    }
    runs = encoded_runs.join(
        _resolve_shared_strings(encoded_runs, shared_strings), _RUN_KEYS, "left"
    ).withColumns(decoded_columns)
    unreadable_files = fragments.filter("unreadable IS NOT NULL").select(
        "file_id", "unreadable"
    )
    return runs.drop("own", "shared", "texts").unionByName(
        unreadable_files, allowMissingColumns=True
    )


def _resolve_shared_strings(
    encoded_runs: DataFrame, shared_strings: DataFrame
) -> DataFrame:
    """Look up each run's shared strings as ``texts``. Even frequent strings join only once per run."""
    part_counts = shared_strings.groupBy(*PART_KEYS).count()
    offsets = materialize(
        with_running_counter(part_counts, F.col("count")).select(*PART_KEYS, "before")
    )
    lookup = shared_strings.join(offsets, PART_KEYS).selectExpr(
        "file_id", "before + place AS index", "text"
    )
    references = encoded_runs.select(
        *_RUN_KEYS, F.posexplode("shared").alias("slot", "index")
    )
    ordered_texts = F.expr("sort_array(collect_list((slot, text))).text AS texts")
    return (
        references.join(lookup, ["file_id", "index"])
        .groupBy(*_RUN_KEYS)
        .agg(ordered_texts)
    )


def _split_workbook(uri: str, scratch: str, size: int, file: dict) -> Iterator[dict]:
    """Stage the first sheet and shared strings as fragments, yielding an error row if unreadable."""
    file_system, folder = resolve_file_system(scratch)
    try:
        with open_file(uri, file["path"]) as stream:
            for part_no, (tag, fragment) in enumerate(
                _iter_workbook_fragments(stream, size)
            ):
                with file_system.open_output_stream(
                    path := f"{folder}/{uuid.uuid4().hex}.zst"
                ) as out:
                    out.write(fragment)
                yield file | {"tag": tag, "part_no": part_no, "path": path}
    except decoding.UnreadableFileError as error:
        yield file | {"unreadable": str(error)}


def _iter_workbook_fragments(
    stream: IO[bytes], size: int
) -> Iterator[tuple[str, bytes]]:
    with decoding.refusing_damage(), zipfile.ZipFile(stream) as archive:
        for tag, member in decoding.find_first_sheet_members(archive).items():
            with archive.open(member) as xml:
                yield from (
                    (tag, fragment) for fragment in _iter_xml_fragments(xml, tag, size)
                )


def _iter_xml_fragments(xml: IO[bytes], tag: str, size: int) -> Iterator[bytes]:
    """Split XML at ``tag`` elements, prefixing fragments with the document header for its namespaces.

    The parser checks the whole document, but the handler fires only until each block's first match.
    """
    parser = expat.ParserCreate(namespace_separator="}")
    qualified_names = {}
    split_offsets = []

    def record_split_offset(name: str, _attributes: dict) -> None:
        if name.endswith("}" + tag) and name == qualified_names.setdefault(tag, name):
            split_offsets.append(parser.CurrentByteIndex)
            parser.StartElementHandler = None

    header = b""
    buffer = bytearray()
    consumed_bytes = 0
    while block := xml.read(size):
        buffer += block
        parser.StartElementHandler = record_split_offset
        parser.Parse(block)
        if split_offsets:
            segment = bytes(buffer[: split_offsets.pop() - consumed_bytes])
            if header:
                yield header + segment
            header = header or segment
            consumed_bytes = consumed_bytes + len(segment)
            del buffer[: len(segment)]
    parser.Parse(b"", True)
    yield header + buffer


def _iter_fragment_elements(
    scratch: str, fragment: dict
) -> Iterator[ElementTree.Element]:
    parser = ElementTree.XMLPullParser()
    with resolve_file_system(scratch)[0].open_input_stream(fragment["path"]) as stream:
        while block := stream.read(_FEED_BYTES):
            parser.feed(block)
            parser.flush()
            yield from decoding.iter_elements_by_tag(
                fragment["tag"], parser.read_events()
            )


def _parse_shared_strings(scratch: str, fragment: dict) -> Iterator[dict]:
    for position, element in enumerate(_iter_fragment_elements(scratch, fragment)):
        yield fragment | {
            "place": position,
            "text": decoding.extract_rich_text(element),
        }


def _parse_encoded_runs(scratch: str, fragment: dict) -> Iterator[dict]:
    try:
        for run in split_into_runs(
            decoding.parse_sheet_rows(_iter_fragment_elements(scratch, fragment))
        ):
            yield fragment | run | _dictionary_encode(run["rows"]) | {"read_as": "xlsx"}
    except ValueError:
        yield fragment | {"unreadable": decoding.CORRUPT_WORKBOOK_ERROR}


def _dictionary_encode(rows: tuple) -> dict:
    inline_codes, shared_codes = {}, {}

    def encode_cell(cell: str | int) -> int:
        if isinstance(cell, str):
            return inline_codes.setdefault(cell, len(inline_codes))
        return -1 - shared_codes.setdefault(cell, len(shared_codes))

    rows = [
        (number, is_relative, list(map(encode_cell, cells)))
        for number, is_relative, cells in rows
    ]
    return {"rows": rows, "own": list(inline_codes), "shared": list(shared_codes)}

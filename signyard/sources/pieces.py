"""Copy large files in parallel as fixed-size pieces and read them back as a single file.

A copy is a folder ``<file_id>-<size>-<piece size>/`` of numbered pieces. Readers can locate any
byte offset without listing the folder, and the trailing slash distinguishes it from a regular file.
"""

import uuid
from collections.abc import Iterable
from functools import partial
from io import SEEK_SET, BufferedReader, RawIOBase

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.sources.folders import resolve_file_system, flat_map_jobs

PIECE_BYTES = 32 << 20
_BUFFER_BYTES = 1 << 16


def open_file(uri: str, path: str) -> BufferedReader:
    """Open a file or a folder of pieces for random access, using the file system of ``uri``."""
    file_system, _ = resolve_file_system(uri)
    raw = (
        _PieceReader(file_system, path)
        if path.endswith("/")
        else file_system.open_input_file(path)
    )
    return BufferedReader(raw, _BUFFER_BYTES)


def copy_in_pieces(files: DataFrame, uri: str, root_uri: str, folder: str) -> DataFrame:
    """Eagerly copy files to a folder under ``root_uri``, adding the relative path as ``pieces``.

    ``files`` must have ``file_id``, ``size``, ``uploaded_at`` and a ``path`` on the file system of
    ``uri``. The job fails if a file was modified after it was listed, since its pieces could come
    from different versions. Each piece is written to a temporary file and renamed when complete.
    """
    pieces_path = F.format_string(
        f"%s/%d-%d-{PIECE_BYTES}/", F.lit(folder), "file_id", "size"
    )
    copies = files.withColumn("pieces", pieces_path)
    piece_numbers = (
        f"explode(sequence(0, greatest(size - 1, 0) DIV {PIECE_BYTES})) AS number"
    )
    jobs = copies.selectExpr("path", "size", "uploaded_at", "pieces", piece_numbers)
    copy_piece = partial(_copy_piece, uri, root_uri, PIECE_BYTES)
    flat_map_jobs(jobs, copy_piece, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    return copies


def _copy_piece(uri: str, root_uri: str, piece_bytes: int, job: dict) -> Iterable[dict]:
    (source_fs, _), (target_fs, root) = resolve_file_system(uri), resolve_file_system(
        root_uri
    )
    folder = f"{root}/{job['pieces']}"
    if target_fs.get_file_info(piece_path := f"{folder}{job['number']}").is_file:
        return ()
    with source_fs.open_input_file(job["path"]) as file:
        content = file.read_at(piece_bytes, job["number"] * piece_bytes)
    current_info = source_fs.get_file_info(job["path"])
    if (current_info.size, current_info.mtime) != (job["size"], job["uploaded_at"]):
        raise OSError(f"{job['path']} has changed since it was listed")
    target_fs.create_dir(folder)
    with target_fs.open_output_stream(
        temp_path := f"{folder}_{uuid.uuid4().hex}"
    ) as out:
        out.write(content)
    target_fs.move(temp_path, piece_path)
    return ()


class _PieceReader(RawIOBase):
    def __init__(self, files: fs.FileSystem, folder: str):
        self._files = files
        self._folder = folder
        self._place = 0
        self._size, self._piece_bytes = map(
            int, folder.removesuffix("/").split("-")[-2:]
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = SEEK_SET) -> int:
        if (position := (0, self._place, self._size)[whence] + offset) < 0:
            raise OSError("Cannot seek before the start of a file")
        self._place = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        piece_no, offset = divmod(self._place, self._piece_bytes)
        num_bytes = max(
            min(len(buffer), self._piece_bytes - offset, self._size - self._place), 0
        )
        if num_bytes:
            with self._files.open_input_file(f"{self._folder}{piece_no}") as piece:
                buffer[:num_bytes] = piece.read_at(num_bytes, offset)
        self._place += num_bytes
        return num_bytes

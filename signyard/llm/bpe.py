"""Streaming BPE encoder and decoder, and the Spark operators built on them.

Output matches the ``tokenizers`` library without added special tokens, truncation or padding.
Special tokens that appear in the text are encoded to their ids and preserved when decoding.
"""

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.llm.batches import (
    get_string_buffers,
    sizes_to_offsets,
    sanitize_text,
    with_computed_columns,
)
from signyard.llm.memo import WordCache, split_on_marker
from signyard.llm.vocabulary import BYTE_TO_CHAR, Vocabulary, read_tokenizer_file

END_OF_TEXT = -1
# The encoder reads READ_CHARS characters at a time and applies merges after buffering BUFFER_CHARS.
READ_CHARS = 2048
BUFFER_CHARS = 1 << 17
DECODE_TOKENS = 1 << 16
# Characters of lookahead needed to confirm that a piece (pre-token) has ended: 'l may become 'll.
_SPLIT_LOOKAHEAD = 3
# Any character other than a combining mark or Hangul jamo is a safe normalization boundary.
_LAST_BASE_CHAR_PATTERN = regex.compile(r"(?r)[^\p{M}\u1100-\u11FF]")


class Encoder:
    """Streaming BPE encoder that buffers only the text whose tokens later input could change.

    It buffers a special token's length of raw text, a base character with its combining marks, a
    few characters for the pre-tokenizer pattern, and the merge lookahead of the current piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._special_chars = max(map(len, special_tokens), default=1)
        self._normalize = (
            vocabulary.normalizer.normalize_str if vocabulary.normalizer else str
        )
        self._raw = self._unsplit = ""
        self._open_piece = b""
        self._pieces: list[bytes] = []
        # Special token ids and END_OF_TEXT markers, and the number of pieces preceding each.
        self._marks: list[int] = []
        self._mark_places: list[int] = []

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes awaiting more input."""
        return len(self._raw) + len(self._unsplit) + len(self._open_piece)

    def feed(self, text: str, last: bool = False) -> None:
        """Consume a chunk of text. If ``last``, append ``END_OF_TEXT`` and start a new text."""
        *segments, remainder = self._special.split(self._raw + text)
        for i in range(0, len(segments), 2):
            self._close(segments[i], self._vocabulary.special_ids[segments[i + 1]])
        if last:
            self._raw = ""
            self._close(remainder, END_OF_TEXT)
            return
        base_match = _LAST_BASE_CHAR_PATTERN.search(
            remainder, 0, max(len(remainder) - self._special_chars + 1, 0)
        )
        split_pos = base_match.start() if base_match else 0
        self._raw = remainder[split_pos:]
        self._extend(remainder[:split_pos])

    def emit(self) -> np.ndarray:
        """Return the token ids finalized since the last call."""
        merges = self._vocabulary.merges
        offsets = sizes_to_offsets(
            np.fromiter(map(len, self._pieces), np.int64, len(self._pieces))
        )
        data = b"".join([*self._pieces, self._open_piece])
        tokens = merges.apply(np.frombuffer(data, np.uint8), offsets[1:])
        boundaries = np.append(np.flatnonzero(tokens >= 0), len(data))
        stable_end = max(offsets[-1], len(data) - merges.lookahead)
        num_stable = np.searchsorted(boundaries, stable_end, "right") - 1
        marker_positions = np.searchsorted(boundaries, offsets[self._mark_places])
        ids = np.insert(tokens[boundaries[:num_stable]], marker_positions, self._marks)
        self._open_piece = data[boundaries[num_stable] :]
        self._pieces, self._marks, self._mark_places = [], [], []
        return ids

    def stream(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield batches of token ids, with ``END_OF_TEXT`` after each text."""
        buffered_chars = 0
        for text in texts:
            last_chunk_start = max(len(text) - 1, 0) // READ_CHARS * READ_CHARS
            for start in range(0, last_chunk_start, READ_CHARS):
                self.feed(text[start : start + READ_CHARS])
                yield self.emit()
            self.feed(text[last_chunk_start:], last=True)
            buffered_chars += len(text) - last_chunk_start + 1
            if buffered_chars >= BUFFER_CHARS:
                buffered_chars = 0
                yield self.emit()
        yield self.emit()

    def _close(self, raw_text: str, marker_id: int) -> None:
        self._add(
            self._vocabulary.pieces.findall(self._unsplit + self._normalize(raw_text))
        )
        self._unsplit = ""
        self._marks.append(marker_id)
        self._mark_places.append(len(self._pieces))

    def _extend(self, raw_text: str) -> None:
        text, self._unsplit = self._unsplit + self._normalize(raw_text), ""
        for piece in self._vocabulary.pieces.finditer(text):
            if piece.end() + _SPLIT_LOOKAHEAD > len(text):
                # The pattern only needs the last few characters to resume matching this piece.
                split_pos = max(piece.start(), piece.end() - _SPLIT_LOOKAHEAD)
                self._open_piece += text[piece.start() : split_pos].encode()
                self._unsplit = text[split_pos:]
                return
            self._add([piece.group()])

    def _add(self, pieces: list[str]) -> None:
        for piece in pieces:
            self._pieces.append(self._open_piece + piece.encode())
            self._open_piece = b""


class Decoder:
    """Streaming BPE decoder that buffers the bytes of an incomplete UTF-8 character.

    Unknown ids are skipped and invalid UTF-8 becomes U+FFFD. If the tokenizer file has no decoder,
    token strings are joined with spaces to match ``tokenizers``, unless ``readable`` is set.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        id_to_token = {
            id_: token
            for token, id_ in (vocabulary.ids | vocabulary.special_ids).items()
        }
        if readable or vocabulary.has_decoder:
            self._gap = b""
            to_bytes = partial(
                _token_to_bytes, word_end=vocabulary.word_end if readable else ""
            )
        else:
            self._gap, to_bytes = b" ", str.encode
        id_to_bytes = {
            id_: self._gap + to_bytes(token) for id_, token in id_to_token.items()
        }
        self._bytes = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_token) + 1)]
        )
        self._unfinished, self._begun = b"", False

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Decode a chunk of ids into complete characters. If ``last``, reset for a new text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._bytes))]
        data = get_string_buffers(self._bytes.take(valid_ids))[0].tobytes()
        if data and not self._begun:
            data, self._begun = data.removeprefix(self._gap), True
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self._unfinished, self._begun = data[consumed:], self._begun and not last
        return text

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        self.feed(np.empty(0, np.int32), last=True)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return [self._text(token_ids) for token_ids in np.split(ids, offsets[1:])[:-1]]

    def _text(self, ids: np.ndarray) -> str:
        return "".join(
            self.feed(
                ids[start : start + DECODE_TOKENS], start + DECODE_TOKENS >= len(ids)
            )
            for start in range(0, len(ids), DECODE_TOKENS)
        )


_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_TO_CHAR)}


def _token_to_bytes(token: str, word_end: str) -> bytes:
    if word_end and token.endswith(word_end):
        token = token.removesuffix(word_end) + BYTE_TO_CHAR[ord(" ")]
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def encode_texts(
    vocabulary: Vocabulary, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count per text."""
    return split_on_marker(
        np.concatenate(list(Encoder(vocabulary).stream(texts))), END_OF_TEXT
    )


def encode(
    docs: DataFrame, tokenizer: str | None = None, column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column by encoding each text in full, without a shuffle.

    Null or empty text yields no ids. All rows are preserved, including duplicates, and an existing
    ``token_ids`` column is replaced.
    """
    word_cache = _broadcast_word_cache(docs, Vocabulary(read_tokenizer_file(tokenizer)))
    return with_computed_columns(
        docs,
        sanitize_text(column),
        lambda texts: [word_cache.value.encode(texts)],
        "token_ids array<int>",
    )


def decode(
    docs: DataFrame, tokenizer: str | None = None, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null lists, null ids and unknown ids yield no text."""
    decoder = Decoder(Vocabulary(read_tokenizer_file(tokenizer)), readable)
    return with_computed_columns(
        docs, F.col("token_ids"), lambda ids: [decoder.decode(ids)], "decoded string"
    )


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode in one pass to avoid serializing the ids through the JVM in between."""
    vocabulary = Vocabulary(read_tokenizer_file(tokenizer))
    word_cache = _broadcast_word_cache(docs, vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = word_cache.value.encode(texts)
        return ids, decoder.decode(ids)

    return with_computed_columns(
        docs, sanitize_text(), encode_and_decode, "token_ids array<int>, decoded string"
    )


def _broadcast_word_cache(docs: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(
        WordCache(partial(encode_texts, vocabulary))
    )

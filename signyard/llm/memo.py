"""Word-level token cache that avoids re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from signyard.llm.batches import (
    to_list_array,
    get_string_buffers,
    sizes_to_offsets,
    spans,
)

# The cache has 2 ** SLOT_BITS slots of 32 bytes, and is reset once it holds more than POOL_IDS ids.
SLOT_BITS = 20
POOL_IDS = 1 << 23
WORDS_AT_ONCE = 1 << 16
# A key is the word's bytes padded with 0xFF, which UTF-8 never uses. Longer words are not cached.
_KEY_BYTES = 24
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.int64
)
_ODD_MULTIPLIERS = np.array(
    [0x1E3779B97F4A7C15, 0x3F58476D1CE4E5B9, 0x14D049BB133111EB]
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class WordCache:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    ``encode_words`` returns the concatenated token ids of its input words and the token count per
    word. The cache is direct-mapped with a fixed size: a word evicts the entry in the slot it
    hashes to. When broadcast, it persists across tasks in the same Python worker.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_words = encode_words
        # Each slot holds a key, followed by the packed pool offset and count of its token ids.
        self._slots: np.ndarray | None = None
        self._pool, self._used = np.empty(0, np.int32), 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        content, offsets = get_string_buffers(texts)
        boundaries = _find_word_boundaries(content, offsets)
        padded = np.pad(content, (0, _KEY_BYTES))
        batches = (
            boundaries[i : i + WORDS_AT_ONCE + 1]
            for i in range(0, len(boundaries), WORDS_AT_ONCE)
        )
        ids, counts = map(
            np.concatenate, zip(*(self._recall(padded, batch) for batch in batches))
        )
        return to_list_array(
            ids, np.diff(sizes_to_offsets(counts)[np.searchsorted(boundaries, offsets)])
        )

    def _recall(
        self, content: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._slots is None or self._used > POOL_IDS:
            self._slots = np.zeros((1 << SLOT_BITS, 4), np.int64)
            self._pool, self._used = np.empty(POOL_IDS, np.int32), 0
        lengths = np.minimum(np.diff(boundaries), _KEY_BYTES)
        byte_windows = np.ndarray(
            len(content) - _KEY_BYTES, f"V{_KEY_BYTES}", content, 0, (1,)
        )
        keys = byte_windows[boundaries[:-1]].view(np.int64).reshape(
            -1, 3
        ) | _PADDING_MASKS.take(lengths, 0)
        slots = (keys @ _ODD_MULTIPLIERS >> (64 - SLOT_BITS)) + (1 << (SLOT_BITS - 1))
        *cached_keys, pool_refs = self._slots.take(slots, axis=0).T
        key_diff = (
            (cached_keys[0] ^ keys[:, 0])
            | (cached_keys[1] ^ keys[:, 1])
            | (cached_keys[2] ^ keys[:, 2])
        )

        misses = np.flatnonzero((key_diff != 0) | (pool_refs == 0))
        words = pa.LargeStringArray.from_buffers(
            len(keys), *map(pa.py_buffer, (boundaries, content))
        )
        missed_words = words.take(misses).dictionary_encode()
        pool_refs[misses] = self._pooled(missed_words.dictionary)[
            missed_words.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], pool_refs[cacheable]]
        )

        counts = pool_refs & 0xFFFFFFFF
        return self._pool.take(spans(pool_refs >> 32, counts)), counts

    def _pooled(self, words: pa.Array) -> np.ndarray:
        """Append the words' token ids to the pool and return their packed offsets and counts."""
        ids, counts = self._encode_words(words.to_numpy(zero_copy_only=False).tolist())
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.pad(self._pool, (0, self._used - len(self._pool)))
        self._pool[start : self._used] = ids
        return (start + sizes_to_offsets(counts)[:-1]) << 32 | counts


def split_on_marker(ids: np.ndarray, end_marker: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids without end-of-sequence markers, and the length of each sequence."""
    ends = np.flatnonzero(ids == end_marker)
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be token boundaries.

    These fall between texts, where whitespace starts, and between a lowercase letter and a
    following comma or period.
    """
    is_space = (content == 0x20) | (content - 0x09 < 5)
    is_punct = (content == ord(",")) | (content == ord("."))
    ends_lowercase = content - ord("a") < 26
    # Include the letters ß to ÿ, excluding the division sign in that range.
    ends_lowercase[1:] |= (
        (content[:-1] == 0xC3) & (content[1:] >= 0x9F) & (content[1:] != 0xB7)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1] | is_punct[1:] & ends_lowercase[:-1]
    )
    for byte in _MULTIBYTE_SPACE_BYTES:
        is_boundary[2:] &= content[:-1] != byte
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

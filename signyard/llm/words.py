"""Split batches of text into words and n-grams, represented as flat arrays of 64-bit hashes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from signyard.llm.batches import sizes_to_offsets, spans

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and the word count per text."""
    return flatten_where(
        pc.ascii_split_whitespace(texts), lambda words: pc.not_equal(words, "")
    )


def flatten_where(
    lists: pa.ListArray, predicate: Callable[[pa.Array], pa.Array]
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements matching ``predicate`` and the match count per list."""
    elements = lists.flatten()
    mask = predicate(elements)
    offsets = sizes_to_offsets(lists.value_lengths().to_numpy())
    dropped_idx = np.flatnonzero(~mask.to_numpy(zero_copy_only=False))
    counts = np.diff(offsets - np.searchsorted(dropped_idx, offsets))
    return elements.filter(mask) if len(dropped_idx) else elements, counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a hash of each string that is stable across processes."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes.take(encoded.indices.to_numpy())


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of its next item."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_hashes
    return mixed


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams within each text, returning hashes, start indices and counts per text."""
    hashes = word_hashes
    for shift in range(1, ngram_size):
        hashes = combine_hashes(hashes[:-1], word_hashes[shift:])
    ngram_counts = np.maximum(word_counts - ngram_size + 1, 0)
    starts = spans(sizes_to_offsets(word_counts)[:-1], ngram_counts)
    return hashes.take(starts), starts, ngram_counts

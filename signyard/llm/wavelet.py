"""Shard file format: token ids of consecutive documents stored as a compressed wavelet matrix.

Each token is assigned a Huffman code. Bit plane 0 holds the first bit of each position's code.
Positions are then stably sorted by that bit, and the next plane holds their next bit in the new
order. Codes are assigned so that completed ones sort last and are omitted from later planes
(Claude, Navarro and Ordóñez, "The wavelet matrix", 2015). Storage is therefore close to the
entropy of the ids, while reading, counting or locating a token takes one rank or select per plane.

All numbers are little-endian. The file contains a header, a zstd frame of int64 metadata tables,
and the bit plane blocks, in that order. The tables hold each document's id, id validity flag and
length; each token's id, count and code length; and each block's popcount and compressed size. Each
block is a separate zstd frame, so a lookup only decompresses the blocks it reads.
"""

import heapq
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from signyard.llm.batches import sizes_to_offsets

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 17
# Magic bytes, document count, distinct token count, bits per block, compressed metadata size.
_HEADER_FORMAT = "<8s4q"


class ShardWriter:
    """Buffers documents and writes them as a shard. Buffers are reused across shards."""

    def __init__(self):
        self._values = self._spare = np.empty(0, np.uint32)
        self.clear()

    def clear(self) -> None:
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []
        self.n_tokens = 0

    @property
    def n_documents(self) -> int:
        return len(self._lengths)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start, self.n_tokens = self.n_tokens, self.n_tokens + len(ids)
        if self.n_tokens > len(self._values):
            buffered_ids = self._values[:start]
            self._values, self._spare = np.empty(
                (2, max(2 * self.n_tokens, 1 << 23)), np.uint32
            )
            self._values[:start] = buffered_ids
        self._values[start : self.n_tokens] = ids
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids))

    def write(self, out: BinaryIO) -> None:
        """Write the buffered documents and reset the writer."""
        shape = self._replace_ids_by_codes()
        blocks = []
        popcounts = []
        compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        for plane, size in enumerate(shape.sizes[:-1]):
            for bits in self._sort_by_bit(plane, size):
                blocks.append(compress(np.packbits(bits, bitorder="little")))
                popcounts.append(np.count_nonzero(bits))

        has_id = [doc_id is not None for doc_id in self._doc_ids]
        tables = [[doc_id or 0 for doc_id in self._doc_ids], has_id, self._lengths]
        tables += [
            shape.tokens,
            shape.counts,
            shape.lengths,
            popcounts,
            list(map(len, blocks)),
        ]
        metadata = compress(np.concatenate(tables, dtype="<i8"))
        sizes = self.n_documents, len(shape.tokens), BLOCK_BITS, len(metadata)
        out.writelines([struct.pack(_HEADER_FORMAT, MAGIC, *sizes), metadata, *blocks])
        self.clear()

    def _replace_ids_by_codes(self) -> "_Shape":
        ids = self._values[: self.n_tokens]
        chunks = np.array_split(ids, len(ids) // BLOCK_BITS + 1)
        bins = int(ids.max(initial=1)) + 1
        frequencies = sum(np.bincount(chunk, minlength=bins) for chunk in chunks)
        # Include at least two tokens so that every code is at least one bit long.
        tokens = np.union1d(np.flatnonzero(frequencies), [0, 1])
        shape = _Shape(
            tokens, frequencies[tokens], _huffman_code_lengths(frequencies[tokens])
        )
        id_to_code = np.zeros(bins, np.uint32)
        id_to_code[tokens] = shape.codes
        for chunk in chunks:
            chunk[:] = id_to_code.take(chunk)
        return shape

    def _sort_by_bit(self, plane: int, size: int) -> Iterator[np.ndarray]:
        """Stably sort the first ``size`` codes by one bit, yielding each block's unsorted bits."""
        codes = self._values
        ones_buffer = self._spare
        n_zeros = 0
        n_ones = 0
        for start in range(0, size + 1, BLOCK_BITS):
            block = codes[start : min(start + BLOCK_BITS, size)]
            yield (bits := block & (1 << plane) != 0)
            zero_codes = block.compress(~bits)
            one_codes = block.compress(bits)
            codes[n_zeros : n_zeros + len(zero_codes)] = zero_codes
            ones_buffer[n_ones : n_ones + len(one_codes)] = one_codes
            n_zeros = n_zeros + len(zero_codes)
            n_ones = n_ones + len(one_codes)
        codes[n_zeros:size] = ones_buffer[:n_ones]


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths, smoothing the counts to keep every code under 32 bits."""
    heap = sorted(zip((counts + (counts.sum() >> 20) + 1).tolist(), range(len(counts))))
    parents = [0] * (2 * len(counts) - 2)
    for parent in range(len(counts), len(parents) + 1):
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = parent
        heapq.heappush(heap, (left_weight + right_weight, parent))
    depths = [0] * (len(parents) + 1)
    for node in reversed(range(len(parents))):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(counts)])


class _Shape:
    """Codes (least significant bit first) and bit plane sizes, derived from the code lengths."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        self.tokens = tokens
        self.counts = counts
        self.lengths = lengths
        self.codes = np.zeros(len(tokens), np.int64)
        prefixes = np.zeros(1, np.int64)
        for plane in range(lengths.max()):
            candidates = np.append(prefixes, prefixes | 1 << plane)
            is_leaf = lengths == plane + 1
            prefixes, self.codes[is_leaf] = np.split(
                candidates, [len(candidates) - is_leaf.sum()]
            )
        self.sizes = [
            int(counts[lengths > plane].sum()) for plane in range(lengths.max() + 1)
        ]

    def ending_at(self, plane: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens whose codes end at ``plane``, in sort order, and their counts."""
        is_leaf = self.lengths == plane + 1
        return self.tokens[is_leaf], self.counts[is_leaf]


class Shard:
    """Shard file reader. ``offsets[i : i + 2]`` is the position range of ``doc_ids[i]``."""

    def __init__(self, source: BinaryIO):
        header = struct.unpack(
            _HEADER_FORMAT, source.read(struct.calcsize(_HEADER_FORMAT))
        )
        magic, n_docs, n_vocab, self._block_bits, metadata_size = header
        if magic != MAGIC:
            raise ValueError("Not a token shard")
        self._source = source
        self._decompress = zstandard.ZstdDecompressor().decompress
        tables = np.frombuffer(self._decompress(source.read(metadata_size)), "<i8")
        doc_table, token_table, block_table = np.split(
            tables, [3 * n_docs, 3 * (n_docs + n_vocab)]
        )
        doc_ids, has_id, lengths = doc_table.reshape(3, n_docs)
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.offsets = sizes_to_offsets(lengths)
        self._shape = _Shape(*token_table.reshape(3, n_vocab))
        self.n_tokens = self._shape.sizes[0]

        popcounts, block_sizes = block_table.reshape(2, -1)
        file_offsets = source.tell() + sizes_to_offsets(block_sizes)
        first_block = 0
        # Per plane: block file offsets, and cumulative counts of zeros and ones before each block.
        self._places, self._before = [], []
        for size in self._shape.sizes[:-1]:
            bounds = np.append(np.arange(0, size + 1, self._block_bits), size)
            ones_before = sizes_to_offsets(
                popcounts[first_block : first_block + len(bounds) - 1]
            )
            self._places.append(file_offsets[first_block : first_block + len(bounds)])
            self._before.append((bounds - ones_before, ones_before))
            first_block += len(bounds) - 1
        self._zeros = [int(zeros_before[-1]) for zeros_before, _ in self._before]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.n_tokens)).any():
            raise IndexError("Position outside the shard")
        ids = np.zeros(len(positions), np.int64)
        pending_idx = np.arange(len(positions))
        for plane, next_size in enumerate(self._shape.sizes[1:]):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
            (tokens, counts), is_leaf = (
                self._shape.ending_at(plane),
                positions >= next_size,
            )
            leaves = np.searchsorted(
                next_size + counts.cumsum(), positions[is_leaf], "right"
            )
            ids[pending_idx[is_leaf]] = tokens[leaves]
            positions = positions[~is_leaf]
            pending_idx = pending_idx[~is_leaf]
        return ids

    def count(self, token: int, end: int | None = None) -> int:
        """Count a token's occurrences, optionally only those before position ``end``."""
        lower, upper = self._sorted_range(
            self._code(token), self.n_tokens if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield all positions of a token in ascending order, in batches of bounded size."""
        code = self._code(token)
        lower, upper = self._sorted_range(code, self.n_tokens)
        for start in range(lower, upper, self._block_bits):
            positions = np.arange(start, min(start + self._block_bits, upper))
            for plane, bit in reversed(list(enumerate(code))):
                positions = self._select(
                    plane, bit, positions - bit * self._zeros[plane]
                )
            yield positions

    def tokens(self) -> np.ndarray:
        """Decode all token ids in order by inverting each plane's sort, last plane first."""
        ids = np.empty(self.n_tokens, np.min_scalar_type(self._shape.tokens[-1]))
        unsorted = np.empty_like(ids)
        sizes = self._shape.sizes
        for plane, (zero_offsets, ones_before) in reversed(
            list(enumerate(self._before))
        ):
            tokens, counts = self._shape.ending_at(plane)
            ids[sizes[plane + 1] : sizes[plane]] = tokens.astype(ids.dtype).repeat(
                counts
            )
            one_offsets = self._zeros[plane] + ones_before
            for block in range(len(zero_offsets) - 1):
                bits = self._bits(plane, block)
                target = unsorted[block * self._block_bits :]
                target[np.flatnonzero(~bits)] = ids[
                    zero_offsets[block] : zero_offsets[block + 1]
                ]
                target[np.flatnonzero(bits)] = ids[
                    one_offsets[block] : one_offsets[block + 1]
                ]
            ids, unsorted = unsorted, ids
        return ids

    def _code(self, token: int) -> list[int]:
        """Return a token's code as one bit per plane, or an empty list for an unknown token."""
        shape = self._shape
        matches = np.flatnonzero(shape.tokens == token)
        return [
            shape.codes[i] >> plane & 1
            for i in matches
            for plane in range(shape.lengths[i])
        ]

    def _sorted_range(self, code: list[int], end: int) -> np.ndarray:
        """Map a code's occurrences before ``end`` to their range after its last plane's sort."""
        bounds = np.array([0, end if code else 0])
        for plane, bit in enumerate(code):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, offsets = np.divmod(positions, self._block_bits)
        ranks = self._before[plane][1][blocks]
        for block in np.unique(blocks):
            mask = blocks == block
            ranks[mask] += np.searchsorted(
                np.flatnonzero(self._bits(plane, block)), offsets[mask]
            )
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self._before[plane][bit]
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        positions = blocks * self._block_bits
        for block in np.unique(blocks):
            mask = blocks == block
            offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[mask] += offsets[ranks[mask] - block_ranks[block]]
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._places[plane][block : block + 2]
        self._source.seek(start)
        packed = np.frombuffer(
            self._decompress(self._source.read(end - start)), np.uint8
        )
        size = min(
            self._block_bits, self._shape.sizes[plane] - block * self._block_bits
        )
        return np.unpackbits(packed, count=size, bitorder="little").view(bool)

"""Byte-level BPE vocabulary, merge rules and lookahead computation."""

import json
import os
import re
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers import Regex, Tokenizer, pre_tokenizers

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Supported pre-tokenizer patterns: one keeps a word's leading space, the other drops whitespace.
SPACED_PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Vocabulary files map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CHAR = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

# Sentinel ranks: no rule merges the symbol with the next one, or the symbol ends its piece.
_NO_RULE, _PIECE_END = 2**31 - 2, 2**31 - 1
# Each vectorized pass applies one rule per piece, which is efficient for word-sized pieces.
# Pieces still unfinished after this many passes fall back to heap-based merging.
SIDE_BY_SIDE_PASSES = 32


def read_tokenizer_file(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the end-of-word BPE in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def get_pretokenizer_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex, rejecting configs unsafe for chunking at word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = SPACED_PIECE_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == BARE_PIECE_PATTERN
        ):
            pass
        case _:
            raise ValueError(f"Unsupported pre-tokenizer: {pre_tokenizer}")

    supported = [{"type": "NFC"}, {"type": "Lowercase"}]
    if pattern == BARE_PIECE_PATTERN:
        supported.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    normalizer = config["normalizer"] or {"normalizers": []}
    if any(
        step not in supported for step in normalizer.get("normalizers", [normalizer])
    ):
        raise ValueError(f"Unsupported normalizer: {normalizer}")
    for token in config["added_tokens"]:
        has_flags = any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if has_flags or re.search(r"[\s.,]|^\w", token["content"]):
            raise ValueError(f"Unsupported added token: {token}")
    return pattern


class Vocabulary:
    """Encoding and decoding data parsed from a ``tokenizers`` JSON file."""

    def __init__(self, content: str):
        config = json.loads(content)
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(name) for name in unsupported_options
        ):
            raise ValueError("Only plain byte-level BPE is supported")
        self.pieces = _compile_pattern(get_pretokenizer_pattern(config))
        # Use the tokenizer's own normalizer, since Unicode tables differ between libraries.
        stub_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self.normalizer = Tokenizer.from_str(json.dumps(stub_config)).normalizer
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.has_decoder = config["decoder"] is not None
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.merges = MergeList(rules, self.ids, self.word_end)


def _compile_pattern(pattern: str) -> re.Pattern:
    """Compile a regex, expanding character classes with the ``tokenizers`` Unicode tables."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    ranges = {}
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        splitter = pre_tokenizers.Split(Regex(f"{char_class}+"), "removed", invert=True)
        runs = splitter.pre_tokenize_str(characters)
        ranges[char_class] = "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)
    class_re = "|".join(map(re.escape, ranges))

    def expand_class(match: re.Match) -> str:
        return f"[{re.sub(class_re, lambda m: ranges[m[0]], match[0].strip('[]'))}]"

    return re.compile(
        re.sub(rf"\[.*?]|{class_re}", expand_class, pattern.replace(r"\S", r"[^\s]"))
    )


def compute_lookahead(rules: list[list[str]], word_end: str = "") -> int:
    """Return the number of bytes that must follow a token before it is guaranteed to be final.

    Further input can cause or prevent a merge of the last token ``u``. That affects the previous
    token only through a later rule whose right side was built from ``u``, and so on leftwards.
    The lookahead is the widest such chain of rules (based on Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023). The bound exists if each rule only merges tokens that
    were defined before it.
    """
    alphabet = [char + suffix for char in BYTE_TO_CHAR for suffix in ("", word_end)]
    left_child: dict[str, str | None] = dict.fromkeys(alphabet)
    lookaheads: dict[str, int] = {}
    for left, right in rules:
        if (
            left not in left_child
            or right not in left_child
            or left + right in left_child
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order or repeated"
            )
        chain_width, prefix = 0, right
        while prefix is not None:
            chain_width = max(chain_width, lookaheads.get(prefix, 0))
            prefix = left_child[prefix]
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + chain_width)
        left_child[left + right] = left
    return max(lookaheads.values(), default=0)


class MergeList:
    """BPE merge rules in priority order, with merging vectorized across pieces."""

    def __init__(self, rules: list[list[str]], ids: dict[str, int], word_end: str):
        self.lookahead = compute_lookahead(rules, word_end)
        self._inner = np.array([ids[char] for char in BYTE_TO_CHAR], np.int32)
        self._final = np.array(
            [ids[char + word_end] for char in BYTE_TO_CHAR], np.int32
        )
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in rules], np.int64
        )
        self._merged = np.array([ids[left + right] for left, right in rules], np.int32)

    def apply(self, content: np.ndarray, piece_ends: np.ndarray) -> np.ndarray:
        """Tokenize bytes, returning each token's id at its first byte offset and -1 elsewhere.

        ``piece_ends`` holds exclusive end offsets. Bytes after the last form an incomplete piece.
        """
        tokens = np.full(len(content), -1, np.int32)
        symbols = self._inner.take(content)
        offsets = np.arange(len(content), dtype=np.int32)
        symbols[piece_ends - 1] = self._final[content[piece_ends - 1]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[piece_ends - 1] = ranks[-1:] = _PIECE_END
        for _ in range(SIDE_BY_SIDE_PASSES):
            if not len(symbols):
                return tokens
            bounds = np.append(0, np.flatnonzero(ranks == _PIECE_END) + 1)
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1]).repeat(
                bounds[1:] - bounds[:-1]
            )
            keep = min_ranks < _NO_RULE
            finished_idx = np.flatnonzero(~keep)
            tokens[offsets[finished_idx]] = symbols[finished_idx]

            i = _drop_overlaps(np.flatnonzero((ranks == min_ranks) & keep))
            symbols[i], ranks[i], keep[i + 1] = (
                self._merged[ranks[i]],
                ranks[i + 1],
                False,
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[i] = True
            active = np.flatnonzero(keep)
            symbols = symbols.take(active)
            ranks = ranks.take(active)
            offsets = offsets.take(active)

            i = np.flatnonzero(is_merged.take(active))
            stale_idx = np.concatenate([i - 1, i])
            stale_idx = stale_idx[ranks[stale_idx] != _PIECE_END]
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
        tokens[offsets] = self._merge_in_turn(symbols.tolist(), ranks.tolist())
        return tokens

    def _merge_in_turn(self, symbols: list[int], ranks: list[int]) -> list[int]:
        """Merge a linked list's lowest-rank pair, leftmost on ties, until no rule applies."""
        prevs = list(range(-1, len(symbols)))
        nexts = list(range(1, len(symbols) + 1))
        heap = sorted((rank, i) for i, rank in enumerate(ranks) if rank < _NO_RULE)
        # Add a sentinel for index -1, the first symbol's predecessor.
        ranks.append(_PIECE_END)
        while heap:
            rank, i = heappop(heap)
            if ranks[i] != rank:
                continue
            right = nexts[i]
            symbols[i], ranks[i], nexts[i] = (
                self._merged.item(rank),
                ranks[right],
                nexts[right],
            )
            symbols[right], ranks[right], prevs[nexts[i]] = -1, _NO_RULE, i
            for left in (prevs[i], i):
                if ranks[left] != _PIECE_END:
                    pair = symbols[left] << 32 | symbols[nexts[left]]
                    ranks[left] = self._rank_of.get(pair, _NO_RULE)
                    if ranks[left] < _NO_RULE:
                        heappush(heap, (ranks[left], left))
        return symbols

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_RULE, ranks).astype(np.int32)


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other match in a run of adjacent matches (e.g. ``aaaa``), leftmost first."""
    is_adjacent = positions[1:] == positions[:-1] + 1
    if not is_adjacent.any():
        return positions
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, is_adjacent), 0, positions)
    )
    return positions[(positions - run_starts) % 2 == 0]

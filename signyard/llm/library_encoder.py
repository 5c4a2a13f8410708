"""Encode batches of individual words with the ``tokenizers`` library."""

import json
import re

import numpy as np
from tokenizers import Tokenizer

from signyard.llm.vocabulary import (
    BARE_PIECE_PATTERN,
    BYTE_TO_CHAR,
    get_pretokenizer_pattern,
)

_LATIN_WORD_PATTERN = re.compile(r"[\t-\r ]*[A-Za-zÀ-ÖØ-öø-ÿ]+")


class LibraryEncoder:
    """Callable that encodes words into concatenated token ids and a token count per word.

    If the tokenizer drops whitespace, a word of Latin letters is a single pre-token. Such words are
    passed directly to the tokenizer's model, at a third of the cost of the full pipeline.
    """

    def __init__(self, content: str):
        self._drops_spaces = (
            get_pretokenizer_pattern(json.loads(content)) == BARE_PIECE_PATTERN
        )
        self._library = Tokenizer.from_str(content)
        self._library.no_truncation()
        self._library.no_padding()
        normalizer = self._library.normalizer
        self._folds_case = (
            normalizer is not None and normalizer.normalize_str("A") == "a"
        )

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._library.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            if self._drops_spaces and _LATIN_WORD_PATTERN.fullmatch(word):
                piece = word.lstrip().lower() if self._folds_case else word.lstrip()
                if not piece.isascii():
                    piece = piece.encode().decode("latin-1").translate(BYTE_TO_CHAR)
                ids += [token.id for token in tokenize(piece)]
            else:
                ids += self._library.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.diff(offsets)

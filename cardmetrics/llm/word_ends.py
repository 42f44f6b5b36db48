"""Fast encoding with a vocabulary whose tokens mark the ends of words.

Such a vocabulary (lower case, white space dropped) is described by a file of
the ``tokenizers`` library. Its merges are those of a plain byte-level
vocabulary once each word carries a closing byte: joining a word's last byte
with the closing one always comes first. So a text is normalised and its words
are closed as a whole column of code points, and one call to ``tiktoken`` gives
all ids. Texts with a zero byte or with characters of which the two libraries
have different Unicode tables are left to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
_CLOSING = b"\0"
_SPACE, _LETTER, _DIGIT, _OTHER, _UNSURE = range(5)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and that byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _kinds() -> np.ndarray:
    """What each code point is to the split pattern; unassigned ones and surrogates are unsure."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = np.arange(0x110000, dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _DIGIT), (r"[\p{Cn}\p{Cs}]+", _UNSURE), (r"\s+", _SPACE)):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    # Libraries know different versions of Unicode, so a code point is only sure if both known here have it.
    newest = [x for x in np.flatnonzero(kinds != _UNSURE).tolist() if unicodedata.category(chr(x)) == "Cn"]
    kinds[newest] = _UNSURE
    return kinds


class WordEndCoder:
    """Encodes whole texts, without special tokens; their strings in a text are plain text."""

    def __init__(self, definition: str):
        self._definition = definition
        self._kinds = _kinds()
        described = json.loads(definition)
        special = {x["content"] for x in described["added_tokens"]}
        symbols = byte_symbols()
        ranks = {}
        for token, number in described["model"]["vocab"].items():
            if token not in special:
                end = token.endswith(WORD_END)
                body = token.removesuffix(WORD_END) if end else token
                ranks[bytes(symbols[x] for x in body) + _CLOSING * end] = number
        self._closed = tiktoken.Encoding("closed words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _plain(self) -> Tokenizer:
        plain = Tokenizer.from_str(self._definition)
        plain.encode_special_tokens = True
        return plain

    def encode(self, text: str) -> list[int]:
        # A final capital sigma is lower-cased like any other one.
        normal = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        codes = np.frombuffer(normal.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self._kinds[codes]
        if "\0" in normal or (kinds == _UNSURE).any():
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._closed.encode_ordinary(_close_words(codes, kinds))


def _close_words(codes: np.ndarray, kinds: np.ndarray) -> str:
    """The words of a text one after the other, each followed by a zero byte.

    Words are contractions (``'s 't 'm 'd 're 've 'll``), runs of letters, single
    digits and runs of other characters.
    """
    if not codes.size:
        return ""
    after = np.append(kinds[1:], _SPACE)
    ends = (kinds != _SPACE) & ((kinds != after) | (kinds == _DIGIT))
    quotes = np.flatnonzero((codes == ord("'")) & (after == _LETTER))
    quotes = quotes[(quotes == 0) | (kinds[quotes - 1] != _OTHER)]
    if quotes.size:
        first, second = codes[quotes + 1], codes[np.minimum(quotes + 2, codes.size - 1)]
        second = np.where(quotes + 2 < codes.size, second, 0)
        short = np.isin(first, [ord(x) for x in "stmd"])
        long = np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
        ends[quotes[short | long]] = False
        ends[quotes[short] + 1] = True
        ends[quotes[long] + 2] = True
    kept = kinds != _SPACE
    closed = np.zeros(int(kept.sum()) + int(ends.sum()), np.uint32)
    places = np.arange(int(kept.sum())) + (np.cumsum(ends) - ends)[kept]
    closed[places] = codes[kept]
    return closed.tobytes().decode("utf-32-le")

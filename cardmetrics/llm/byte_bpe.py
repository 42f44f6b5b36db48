"""Byte-pair encoding in linear time, and decoding.

A sequence of tokens is what merging by rank produces exactly when merging
leaves every two neighbours as they are. So a word is encoded from left to
right: the longest token at a position is tried first, then shorter ones, and
one stays if it is compatible with the token before it. Where none is, the token
before is taken back; no position is tried again after that. An Aho-Corasick
automaton over the vocabulary, with bytes as Latin-1 characters, finds the
tokens at all positions in one pass, and compatible pairs are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmetrics.llm import text_arrays
from cardmetrics.llm.vocabulary import SPLIT_PATTERN

#: Words, and pairs of tokens, that a task remembers before it starts afresh.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
_BLANK_BEFORE_WORD = re.compile(r" (?=\S)")


class BytePairCoder:
    """Encodes text by ``ranks``: the tokens of a vocabulary that has all single bytes, and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._finder.make_automaton()
        self._shorter: dict[int, int | None] = {}
        self._fits: dict[tuple[int | None, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._matches: dict[str, bytes] = {}

    def merged(self, text: bytes) -> list[int]:
        """Ids of a short text by the definition: join the neighbours of lowest rank, leftmost first, while any can be."""
        rank, none = self._ranks.get, len(self._ranks)
        parts = [text[i:i + 1] for i in range(len(text))]
        joined = [rank(text[i:i + 2], none) for i in range(len(text) - 1)]
        while joined and (low := min(joined)) < none:
            at = joined.index(low)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            for i in (at - 1, at):
                if 0 <= i < len(joined):
                    joined[i] = rank(parts[i] + parts[i + 1], none)
        return [self._ranks[part] for part in parts]

    def fits(self, before: int | None, token: int) -> bool:
        """Whether merging leaves ``token`` as it is, alone or behind ``before``."""
        pair = [token] if before is None else [before, token]
        fits = self._fits[before, token] = self.merged(b"".join(self._tokens[x] for x in pair)) == pair
        return fits

    def shorter(self, token: int) -> int | None:
        """The longest other token that ``token`` begins with."""
        if token not in self._shorter:
            text = self._tokens[token]
            self._shorter[token] = next((self._ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._ranks), None)
        return self._shorter[token]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if word in self._ranks:
            return [self._ranks[word]]
        longest = [0] * len(word)
        for end, (back, token) in self._finder.iter(word.decode("latin-1")):
            longest[end - back] = token
        size, known = self._sizes, self._fits
        found: list[int] = []
        closed = set()
        at, before, token = 0, None, longest[0]
        while at < len(word):
            while token is not None:
                if at + size[token] not in closed:
                    fits = known.get((before, token))
                    if fits or fits is None and self.fits(before, token):
                        break
                token = self.shorter(token)
            if token is None:
                closed.add(at)
                token = found.pop()
                at -= size[token]
                token = self.shorter(token)
                before = found[-1] if found else None
            else:
                found.append(token)
                at += size[token]
                before, token = token, longest[at] if at < len(word) else None
        return found

    def _encode(self, text: str) -> bytes:
        coded = []
        for match in self._pattern.findall(text):
            ids = self._matches.get(match)
            if ids is None:
                ids = array("i", self.encode_word(match.encode())).tobytes()
                if len(match) <= LONGEST_REMEMBERED:
                    self._matches[match] = ids
            coded.append(ids)
        return b"".join(coded)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.

        The split pattern always starts a match at a blank before another
        character, so what lies between such blanks is encoded apart and remembered.
        """
        parts, words = text.split(" "), self._words
        new = set(parts[1:]).difference(words)
        if any(not part or part[0].isspace() for part in new):
            parts = _BLANK_BEFORE_WORD.split(text)
            new = set(parts[1:]).difference(words)
        words.update((part, self._encode(f" {part}")) for part in new)
        coded = b"".join([self._encode(parts[0]), *map(words.__getitem__, parts[1:])])
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                del words[part]
        for remembered in (words, self._matches, self._fits):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        return np.frombuffer(coded, np.int32)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; a null or empty text has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker has one copy of the broadcast for all its tasks, so the coder goes on with what it remembers.
        state = shared.value
        coder = state["coder"] = state.get("coder") or BytePairCoder(state["ranks"])
        for whole in batches:
            for batch, text in text_arrays.slices(whole, whole.column("text")):
                coded = [coder.encode(x or "") for x in text.to_pylist()]
                ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes that the ids stand for."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in vocabulary.value.items()}
        for batch in batches:
            decoded = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

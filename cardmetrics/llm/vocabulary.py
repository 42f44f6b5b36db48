"""Byte-level vocabularies as rank files: one base64 token and its rank per line."""

from __future__ import annotations

import base64


#: How texts are split before merging: English contractions, then runs of letters, digits, other characters and
#: white space, the first three with the blank before them. Possessive repeats match the same and never go back.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}

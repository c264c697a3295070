"""Byte-level vocabularies read from tokenizer files."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How texts are cut into pieces before merging.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 letters stand for themselves; all other bytes, in order,
    take the letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_bytes(path: str) -> dict[bytes, int]:
    """The bytes and the id of every token in a tokenizer's JSON file, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"] for token in tokenizer["added_tokens"]}
    letters = byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=1)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """Encodes texts by the JSON file's vocabulary, once for each worker process.

    Ids were dealt in the order of the merges, so the lowest id merges first.
    """
    return tiktoken.Encoding(path, pat_str=PIECE_PATTERN, mergeable_ranks=vocabulary_bytes(path), special_tokens={})

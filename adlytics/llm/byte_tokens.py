"""Byte-level BPE with a vocabulary file of the tokenizers library.

The file's vocabulary is handed to tiktoken, which encodes the same ids several
times faster.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

#: How byte-level files split texts unless they say otherwise.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_names() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies."""
    own = {i: chr(i) for i in range(256) if chr(i).isprintable() and i != 32}
    return own | {i: chr(256 + k) for k, i in enumerate(i for i in range(256) if i not in own)}


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    if model["normalizer"] or model["pre_tokenizer"]["type"] != "ByteLevel" or model["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    values = {name: i for i, name in byte_names().items()}
    ranks = {bytes(map(values.__getitem__, x)): i for x, i in model["model"]["vocab"].items() if x not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a text; strings of special tokens in it become these tokens."""
    return encoding.encode_to_numpy(text or "", allowed_special="all")


def encode_plain(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text that is ordinary text all through."""
    return encoding.encode_to_numpy(text, disallowed_special=())

"""Byte-pair encoding of words cut where no vocabulary token can reach across.

Merges only ever build tokens of the vocabulary. Two neighbouring bytes that no
token holds next to each other can so never end up in one token: the word may be
cut between them and its fragments encoded on their own. There are far fewer
distinct fragments than words, so most are encoded once per worker.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE

from adlytics.llm.byte_tokens import byte_names

#: Entries that a worker remembers before it starts afresh.
REMEMBERED = 400_000

#: The classes that split patterns use, spelled out for the first 256 characters.
LATIN = {
    r"\p{L}": "".join(x for x in map(chr, range(256)) if unicodedata.category(x)[0] == "L"),
    r"\p{N}": "".join(x for x in map(chr, range(256)) if unicodedata.category(x)[0] == "N"),
    r"\s": r"\x09-\x0D\x20\x85\xA0",
}


class _Memory(dict):
    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = made = self.make(key)
        return made


class FragmentEncoder:
    """Encodes and decodes as the tokenizers library does with the same file.

    For byte-level BPE files that split texts by one pattern, lower-case them and
    mark word ends, without truncation, padding or added special tokens. ``ids``
    are little-endian unsigned 32-bit integers, one after another.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.library = Tokenizer.from_file(path)
        vocabulary, merges = model["model"]["vocab"], [tuple(x) for x in model["model"]["merges"]]
        self.suffix = model["model"]["end_of_word_suffix"]
        self.inner, self.last = BPE(vocabulary, merges), BPE(vocabulary, merges, end_of_word_suffix=self.suffix)
        bodies = [token.removesuffix(self.suffix) for token in vocabulary]
        self.together = {pair for body in bodies for pair in map(str.__add__, body, body[1:])}
        added = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.tokens = {i: token for token, i in (vocabulary | added).items()}
        self.added = {token: np.uint32(i).tobytes() for token, i in added.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, added)) + ")")
        pattern = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, characters in LATIN.items():
            pattern = pattern.replace(name, characters)
        self.pattern = re.compile(pattern)
        self.fragments, self.words, self.plain = _Memory(self._fragment), _Memory(self._word), _Memory(self._plain)
        self.names = byte_names()

    def encode(self, text: str) -> bytes:
        return b"".join(self.added.get(part) or self._ids(part) for part in self.marks.split(text) if part)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _ids(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:  # normal forms, and letters that tables may not agree on
            words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return b"".join([self.words[word] for word, _ in words])
        return b"".join(map(self.plain.__getitem__, self.pattern.findall(text.lower())))

    def _plain(self, word: str) -> bytes:
        return self._word(word.encode().decode("latin-1").translate(self.names))

    def _word(self, word: str) -> bytes:
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.together]
        parts = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
        return b"".join([self.fragments[part, i == len(cuts)] for i, part in enumerate(parts)])

    def _fragment(self, part: tuple[str, bool]) -> bytes:
        text, ends = part
        return np.array([x.id for x in (self.last if ends else self.inner).tokenize(text)], "<u4").tobytes()


@cache
def encoder(path: str) -> FragmentEncoder:
    return FragmentEncoder(path)


def with_token_ids(documents: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """The documents with ``ids``, and on request ``decoded``, what they decode to.

    Null texts are encoded as empty ones, which have no ids. Columns of these
    names are replaced, all others stay. Every worker reads ``tokenizer_file``.
    """
    added = [StructField("ids", BinaryType())] + [StructField("decoded", StringType())] * decoded
    kept = documents.drop(*[x.name for x in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [own.encode(text.as_py() or "") for text in part["text"]]
                new = [pa.array(ids, pa.binary())] + [pa.array([own.decode(x) for x in ids], pa.string())] * decoded
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *[x.name for x in added]])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))

"""Token ids of whole texts, cut into pieces that fit a sequence.

A tokenizer file (the JSON of a byte-level BPE tokenizer whose ids follow the
merge order) is read where the job starts and its text travels with the job,
so executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

# The pre-tokenizer's split into contractions, letters, digits, other signs and spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_text(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file: ``path``, or the file ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# Byte-level vocabularies write printable bytes as themselves and the others as 256, 257, ...
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(_PRINTABLE))}

# White space as the split pattern has it. The pattern backtracks over each run of it, which fails
# for about a million blanks, so texts are cut at runs of this length.
LONG_BLANKS = re.compile("[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{10000,}")


def bytes_of_tokens(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(_BYTE_OF[c] for c in token)


def byte_level_encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """A function from a text to the file's ids; added tokens keep their own ids wherever a text contains them."""
    spec = json.loads(tokenizer)
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes_of_tokens(token): i for token, i in spec["model"]["vocab"].items() if token not in added}

    @cache
    def encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        plain = not any(token in text for token in added)  # the quicker way, with the same ids
        ids, at = [], 0
        for run in [*LONG_BLANKS.finditer(text), None]:
            part = text[at:run.start() if run else len(text)]
            ids += encoding(SPLIT).encode_ordinary(part) if plain else encoding(SPLIT).encode(part, allowed_special="all")
            if run:  # its last blank belongs to what follows
                at = run.end() - (run.end() < len(text))
                ids += encoding(r"\s+").encode_ordinary(text[run.start():at])
        return np.array(ids, dtype="<u4")

    return encode


def cut(length: int, width: int) -> list[tuple[int, int]]:
    """(start, end) of the pieces of a document: full ones, but for a shorter first."""
    first = length % width or width
    return [(0, first), *((at, at + width) for at in range(first, length, width))]


def document_ids(batches: Iterator[pa.RecordBatch], encode: Callable[[str], np.ndarray],
                 end_id: int | None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of batches with the columns doc_id and text; a null text is empty."""
    tail = np.array([] if end_id is None else [end_id], dtype="<u4")
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            yield doc_id, np.concatenate([encode(text.as_py() or ""), tail])


def pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, width: int,
           end_id: int | None) -> Iterator[tuple[int | None, int, int, np.ndarray]]:
    """(doc_id, piece, start, ids) of batches with the columns doc_id and text.

    A null text is empty. ``end_id`` closes every document; without it an
    empty document has no piece.
    """
    for doc_id, ids in document_ids(batches, byte_level_encoder(tokenizer), end_id):
        for number, (start, end) in enumerate(cut(len(ids), width) if len(ids) else []):
            yield doc_id, number, start, ids[start:end]

"""Byte-level BPE encoding and decoding by tree reduction.

A long text is halved until its parts are short.  The parts are encoded on
their own and joined in pairs, up to the whole text.  Near a joint the tokens
of the parts may be wrong, so a window around it is encoded again.  It grows
until each of its edges lies at a *seam*: a character that isn't white space,
followed by a blank or a line feed.  The split pattern never matches across a
seam and never looks past one to decide what ends there, so the tokens outside
the window are those of the whole text.

Runs without a seam are single parts.  Their long matches are encoded by the
same reduction over bytes: two halves fit together if the last token of the
left one and the first of the right one encode to themselves, and a list of
tokens of which all neighbours fit is the encoding.

Decoding concatenates the bytes of parts up the tree.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from augury.llm.batches import id_and_text, map_texts

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the rank files were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 2048
PART_BYTES = 256
PART_IDS = 4096
FIRST_WINDOW = 32
SEAM = re.compile(r"\S(?=[ \n])")


class Codec:
    """Encodes and decodes with the ranks of one file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.table = {rank: token for token, rank in self.ranks.items()}
        self.sizes = {rank: len(token) for rank, token in self.table.items()}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.split = regex.compile(SPLIT)

    # -- texts ---------------------------------------------------------------

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``; an empty text has none."""
        if len(text) <= PART_CHARS or not SEAM.search(text):
            return self._encode_part(text)
        mid = len(text) // 2
        left, right = text[:mid], text[mid:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        width, start, end = FIRST_WINDOW, None, None
        while start is None or end is None:
            if start is None:
                last = None
                for last in SEAM.finditer(left, max(0, len(left) - width)):
                    pass
                start = last.end() if last else 0 if width >= len(left) else None
            if end is None:
                first = SEAM.search(right, 0, width)
                end = first.end() if first else len(right) if width >= len(right) else None
            width *= 4
        keep = self._count_back(left_ids, len(left[start:].encode()))
        skip = self._count(right_ids, len(right[:end].encode()))
        return left_ids[:keep] + self._encode_part(left[start:] + right[:end]) + right_ids[skip:]

    def _encode_part(self, text: str) -> list[int]:
        if len(text) <= PART_CHARS:
            return self.plain.encode_ordinary(text)
        return [i for piece in self.split.findall(text) for i in self.encode_piece(piece.encode())]

    def _count(self, ids: list[int], n_bytes: int) -> int:
        """How many tokens from the start make up ``n_bytes``."""
        done = k = 0
        while done < n_bytes:
            done += self.sizes[ids[k]]
            k += 1
        return k

    def _count_back(self, ids: list[int], n_bytes: int) -> int:
        """How many tokens are left without the last ``n_bytes``."""
        done, k = 0, len(ids)
        while done < n_bytes:
            k -= 1
            done += self.sizes[ids[k]]
        return k

    # -- one match of the split pattern --------------------------------------

    def _bytes(self, piece: bytes) -> list[int]:
        return self.plain._encode_single_piece(piece)

    def _fit(self, a: int, b: int) -> bool:
        return self._bytes(self.table[a] + self.table[b]) == [a, b]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match, however long."""
        if len(piece) <= PART_BYTES:
            return self._bytes(piece)
        parts = [self._bytes(piece[i : i + PART_BYTES]) for i in range(0, len(piece), PART_BYTES)]
        while len(parts) > 1:
            pairs = [self._join_bytes(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]

    def _join_bytes(self, left: list[int], right: list[int]) -> list[int]:
        if self._fit(left[-1], right[0]):
            return left + right
        width = 2
        while True:
            a, b = left[-width:], right[:width]
            middle = self._bytes(b"".join(self.table[i] for i in a + b))
            before, after = left[: -len(a)], right[len(b) :]
            if (not before or self._fit(before[-1], middle[0])) and (not after or self._fit(middle[-1], after[0])):
                return before + middle + after
            width *= 2

    # -- decoding ------------------------------------------------------------

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        parts = [self.plain.decode_bytes(ids[i : i + PART_IDS]) for i in range(0, len(ids), PART_IDS)] or [b""]
        while len(parts) > 1:
            parts = [b"".join(parts[i : i + 2]) for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """One codec per worker process and rank file."""
    return Codec(rank_file)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the 50k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Encode every whole text: (doc_id, ids array<int>), with ``decode`` also ``decoded`` binary, made from the ids.

    One row for each input row, repeated ones too.  Null and empty texts get an
    empty list.  An empty table gives an empty table.
    """
    ranks = read_ranks(rank_path)
    fields = [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))] + [("decoded", pa.binary())] * decode
    schema = "doc_id long, ids array<int>" + ", decoded binary" * decode

    def run(ids: list, texts: list[str]) -> list:
        c = codec(ranks)
        found = [c.encode(t) for t in texts]
        ends = [0, *accumulate(map(len, found))]
        flat = pa.array([i for x in found for i in x], pa.int32())
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        return [ids, tokens] + [[c.decode(x) for x in found]] * decode

    return map_texts(id_and_text(docs, id_col, text_col), run, schema, pa.schema(fields))


def decode_ids(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", rank_path: str | None = None) -> DataFrame:
    """Decode lists of token ids: (doc_id, decoded binary); null lists give empty bytes."""
    ranks = read_ranks(rank_path)
    fields = pa.schema([("doc_id", pa.int64()), ("decoded", pa.binary())])

    def run(batches):
        c = codec(ranks)
        for batch in batches:
            decoded = [c.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.binary())], schema=fields)

    rows = tokens.select(tokens[id_col].cast("long").alias("doc_id"), tokens[ids_col].cast("array<int>").alias("ids"))
    return rows.mapInArrow(run, "doc_id long, decoded binary")

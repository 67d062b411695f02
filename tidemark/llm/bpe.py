"""Byte-level BPE encoding and decoding.

A text is cut by the tokenizer's split pattern, and each piece is encoded on
its own.  Within a piece the encoder starts from the longest vocabulary entry
at the current byte (all matches come from one Aho-Corasick pass) and backs
off to shorter entries while the entry does not stand next to its left
neighbour under the merge rules.  Whether two entries can stand side by side
is worked out once per pair and remembered.  A byte position from which no
continuation exists is marked and never tried again, so the work grows with
the length of the piece.  The ids equal those of merging by rank.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents

# The split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"

# Encoded words kept per Python worker, in bytes, and pairs of entries known to stand together or not.
REMEMBERED_BYTES = 64 << 20
REMEMBERED_PAIRS = 1 << 17
# A dictionary entry's own size besides the characters and ids it holds.
ENTRY_BYTES = 200


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file's bytes; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in vocabulary.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.shorter = {rank: self._longest_start(token) for token, rank in ranks.items()}
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matcher.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.matcher.make_automaton()
        self.stand_together = lru_cache(REMEMBERED_PAIRS)(self._stand_together)
        self.pattern = regex.compile(SPLIT_PATTERN)

    def _longest_start(self, token: bytes) -> int | None:
        """The longest entry that begins ``token`` and is shorter than it."""
        for end in range(len(token) - 1, 0, -1):
            rank = self.ranks.get(token[:end])
            if rank is not None:
                return rank
        return None

    def merge_by_rank(self, piece: bytes) -> list[int]:
        """Plain merging of the lowest-ranked pair; only used on two joined entries."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(pairs)
            if lowest == len(self.ranks):
                break
            at = pairs.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _stand_together(self, left: int, right: int) -> bool:
        return self.merge_by_rank(self.tokens[left] + self.tokens[right]) == [left, right]

    def encode_piece(self, text: str) -> list[int]:
        piece = text.encode()
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        tokens, shorter, stand_together = self.tokens, self.shorter, self.stand_together
        size = len(piece)
        longest = [0] * size
        for end, (before, rank) in self.matcher.iter(piece.decode("latin-1")):
            longest[end - before] = rank
        hopeless = bytearray(size + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while True:
            while token is not None:
                end = at + len(tokens[token])
                if not hopeless[end] and (not ids or stand_together(ids[-1], token)):
                    break
                token = shorter[token]
            if token is None:
                hopeless[at] = 1
                token = ids.pop()
                at -= len(tokens[token])
            else:
                ids.append(token)
                if end == size:
                    return ids
                at, token = end, longest[end]

    def encode_text(self, text: str) -> list[int]:
        return [i for piece in self.pattern.findall(text) for i in self.encode_piece(piece)]


def bytes_behind(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that ids stand for, given as little-endian unsigned 32-bit integers."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class WordIds(dict):
    """Ids of `` word`` (with the space before it) as bytes, encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.size = 0

    def packed(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.packed(" " + word)
        size = ENTRY_BYTES + 4 * len(word) + len(ids)
        if self.size + size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        if size <= REMEMBERED_BYTES:
            self[word] = ids
            self.size += size
        return ids

    def encode_whole(self, text: str) -> bytes:
        """Ids of a whole text.

        The split pattern always starts a new piece at a space that a word
        follows, so the parts between such spaces can be encoded alone.
        """
        if SPACE_THEN_SPACE.search(text):
            first, *rest = (part.removeprefix(" ") if n else part
                            for n, part in enumerate(BEFORE_WORD.split(text)))
        else:
            first, *rest = text.split(" ")
        return self.packed(first) + b"".join(map(self.__getitem__, rest))


SPACE_THEN_SPACE = re.compile(r" (?:\s|\Z)")
BEFORE_WORD = re.compile(r"(?= \S)")


@lru_cache(1)
def _encoder(vocabulary: bytes) -> tuple[WordIds, dict[int, bytes]]:
    bpe = ByteBpe(parse_ranks(vocabulary))
    return WordIds(bpe.encode_text), bpe.tokens


@lru_cache(1)
def _tokens(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(vocabulary).items()}


def encode(frame: DataFrame, text: str, vocabulary: bytes, to: str = "ids") -> DataFrame:
    """``frame`` with the column ``to``: ids of ``text`` as little-endian 32-bit integers.

    A null text counts as empty and gives no ids.  No special tokens are
    recognised: their names in a text are ordinary text.  An existing
    column of the name ``to`` is replaced.
    """
    def ids_of(texts: pa.Array) -> pa.Array:
        words, _ = _encoder(vocabulary)
        return pa.array([words.encode_whole(t.as_py() or "") for t in texts], pa.binary())

    udf = F.arrow_udf(ids_of, "binary").asNondeterministic()
    return frame.withColumn(to, udf(F.col(text)))


def decode(frame: DataFrame, ids: str, vocabulary: bytes, to: str = "decoded") -> DataFrame:
    """``frame`` with the column ``to``: the bytes that the packed ``ids`` stand for."""
    def bytes_of(column: pa.Array) -> pa.Array:
        tokens = _tokens(vocabulary)
        return pa.array([bytes_behind(i.as_py() or b"", tokens) for i in column], pa.binary())

    udf = F.arrow_udf(bytes_of, "binary").asNondeterministic()
    return frame.withColumn(to, udf(F.col(ids)))


def encode_and_decode(frame: DataFrame, text: str, vocabulary: bytes, to: str = "coded") -> DataFrame:
    """``frame`` with the struct ``to`` of ``ids`` and what they decode to, worked out in one Python worker."""
    def both(texts: pa.Array) -> pa.Array:
        words, tokens = _encoder(vocabulary)
        ids = [words.encode_whole(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array([bytes_behind(i, tokens) for i in ids], pa.binary())],
            ["ids", "decoded"])

    udf = F.arrow_udf(both, "struct<ids: binary, decoded: binary>").asNondeterministic()
    return frame.withColumn(to, udf(F.col(text)))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    coded = encode_and_decode(documents(spark, root).select("doc_id", "text"), "text", read_vocabulary())
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))

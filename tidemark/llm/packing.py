"""Packs tokenised examples into fixed-length training sequences.

Vector bin packing: a sequence has limits on tokens, on segments and on
tokens that bear loss.  Of the waiting pieces that fit, the one whose demands
have the largest dot product with the room left is placed next, so a piece
goes where it uses what the sequence still has most of.  When nothing fits,
a piece is cut to fill the rest.  A sequence that cannot be filled is cut
into sequences whose lengths are powers of two, which need no padding.

Every task packs the rows of its own partition, a bounded number of waiting
pieces at a time.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import SPLIT_PATTERN, WordIds, parse_ranks, read_vocabulary
from tidemark.llm.tables import documents

MAX_TOKENS = 2048
MAX_SEGMENTS = 256
END_ID = 1
# The vocabulary's only special token; its id follows those of the ranked entries.
SPECIAL = "<|endoftext|>"
WAITING = 512

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of ``(doc, start, ids, loss per token)`` into sequences."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, first_sequence: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.next_sequence = first_sequence
        self.waiting: list[tuple] = []
        self.demands = np.zeros((0, 3))

    def _placed(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Rows of one sequence, or of several with power-of-two lengths."""
        left = sum(len(piece[2]) for piece in pieces)
        room = offset = 0
        for doc, start, ids, loss, total in pieces:
            while len(ids):
                if room == 0:
                    room = 1 << (left.bit_length() - 1) if left < self.limits[0] else left
                    left -= room
                    sequence, offset = self.next_sequence, 0
                    self.next_sequence += 1
                part = ids[:room]
                yield doc, start, len(part), part.tobytes(), total, sequence, offset
                start, ids = start + len(part), ids[len(part):]
                offset, room = offset + len(part), room - len(part)

    def add(self, doc, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple]:
        """Takes one example; gives the rows of sequences that are now complete."""
        size, start = int(self.limits[0]), 0
        while len(ids) - start >= size and loss[start:start + size].sum() <= self.limits[2]:
            yield from self._placed([(doc, start, ids[start:start + size], None, len(ids))])
            start += size
        if start < len(ids):
            self.waiting.append((doc, start, ids[start:], loss[start:], len(ids)))
        if len(self.waiting) >= 2 * WAITING:
            yield from self.pack(WAITING)

    def pack(self, leave: int = 0) -> Iterator[tuple]:
        """Fills sequences until at most ``leave`` pieces wait."""
        waiting = self.waiting
        demands = np.array([(len(p[2]), 1, p[3].sum()) for p in waiting], float).reshape(-1, 3)
        alive = np.ones(len(waiting), bool)
        while alive.sum() > leave:
            room, chosen = self.limits.copy(), []
            while room[0] > 0 and room[1] > 0 and alive.any():
                fits = alive & (demands <= room).all(axis=1)
                if fits.any():
                    value = (demands / self.limits) @ (room / self.limits)
                    at = int(np.argmax(np.where(fits, value, -1.0)))
                    chosen.append(waiting[at])
                    room -= demands[at]
                    alive[at] = False
                    continue
                at = int(np.argmax(np.where(alive, demands[:, 0], -1.0)))
                doc, start, ids, loss, total = waiting[at]
                cut = int(min(room[0], np.searchsorted(np.cumsum(loss), room[2], side="right")))
                if cut == 0:
                    break
                chosen.append((doc, start, ids[:cut], loss[:cut], total))
                room -= (cut, 1, loss[:cut].sum())
                waiting[at] = (doc, start + cut, ids[cut:], loss[cut:], total)
                demands[at] = (len(ids) - cut, 1, loss[cut:].sum())
                alive[at] = len(ids) > cut
            yield from self._placed(chosen)
        self.waiting = [piece for piece, left in zip(waiting, alive) if left]


def tokens_within(text: str, sizes: np.ndarray, spans: list[dict]) -> np.ndarray:
    """1 for each token that holds a part of the spans, else 0.

    ``sizes`` has the bytes of each of the text's tokens.  A span is a
    ``start`` (from 0) and a ``length`` in characters; what lies beyond the
    text is ignored.
    """
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    at = np.cumsum([0, *(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
    edges = np.array([(s["start"], s["start"] + s["length"]) for s in spans if s], np.int64).reshape(-1, 2)
    edges = at[np.clip(edges, 0, len(points))]
    edges = edges[edges[:, 0] < edges[:, 1]]
    ends = np.cumsum(sizes)
    steps = np.zeros(len(sizes) + 1, np.int64)
    np.add.at(steps, np.searchsorted(ends, edges[:, 0], side="right"), 1)
    np.add.at(steps, np.searchsorted(ends - sizes, edges[:, 1]), -1)
    return (np.cumsum(steps[:-1]) > 0).astype(np.int32)


def pack_documents(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text: str = "text",
                   max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
                   max_loss: int | None = None, end_id: int = END_ID, loss_spans: str | None = None) -> DataFrame:
    """Pieces of all documents with their places in sequences.

    A document's tokens are its byte-level BPE ids and then ``end_id``.  The
    name of the special token in a text gives that token's id.  ``ids`` holds
    a piece's tokens as little-endian 32-bit integers.  A null text counts as
    empty.  ``max_loss`` defaults to ``max_tokens``.  Sequence numbers are
    unique, not consecutive.

    For instruction data, ``loss_spans`` names a column of arrays of
    ``start`` and ``length`` in characters, as rendered chats have.  Only
    tokens that hold a part of a span bear loss, and the end does if the
    token before it does; a null array has no spans.  Without that column all
    tokens bear loss.  The first token never does, since nothing predicts it.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(vocabulary)
        sizes = np.zeros(len(ranks) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        sizes[-1] = len(SPECIAL)
        coder = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        words = WordIds(coder.encode_ordinary)
        end, special = np.array([[end_id], [len(ranks)]], "<u4")
        packer = Packer(max_tokens, max_segments, max_loss or max_tokens,
                        TaskContext.get().partitionId() << 40)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(schema)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        rows: list[tuple] = []
        for batch in batches:
            for doc, body, *spans in zip(*batch.columns):
                content = body.as_py() or ""
                parts = map(words.encode_whole, content.split(SPECIAL))
                ids = np.frombuffer(special.tobytes().join(parts) + end.tobytes(), "<u4")
                loss = np.ones(len(ids), np.int32)
                if spans:
                    loss[:-1] = tokens_within(content, sizes[ids[:-1]], spans[0].as_py() or [])
                    loss[-1] = loss[-2:][0]
                loss[0] = 0
                rows.extend(packer.add(doc.as_py(), ids, loss))
                if len(rows) >= 2000:
                    yield table(rows)
                    rows = []
        yield table(rows + list(packer.pack()))

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])
    chosen = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"),
                         *([F.col(f"`{loss_spans}`").alias("spans")] if loss_spans else []))
    return chosen.mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Place and checksum of every piece of every document."""
    pieces = pack_documents(documents(spark, root), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

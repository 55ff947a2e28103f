"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the split pattern, and each piece is merged on its own. The
merges of a piece wait in a rank queue: one bucket per merge rank holds the
positions of a linked list of tokens where that merge applies, and a bitmap in
two levels finds the lowest rank in use by find-first-set.
Entries whose tokens have changed since are skipped when they come up. All new
pieces of a batch share one queue, so that a bucket merges in a few numpy steps,
and a piece of a million letters takes time in proportion to its length.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.words import in_pieces
from tillroll.session import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE = regex.compile(SPLIT_PATTERN)
# White space with the run of other characters that follows it. No piece crosses
# from other characters into white space, so chunks are encoded independently.
# The split pattern takes the four ASCII separators as symbols; Python's \s doesn't.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# Each Python worker remembers the ids of short chunks; when full, it starts anew.
REMEMBERED_CHUNKS, LONGEST_REMEMBERED = 500_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 text and rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteBpe:
    """Encodes and decodes by a table of ranks, without special tokens.

    The ids of a text are held as decimal numbers joined by spaces, so that the
    remembered ids of its chunks are joined without touching each id.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.token_of = {str(rank): token for token, rank in ranks.items()}
        self.id_text = [str(i) for i in range(max(self.tokens) + 1)]
        self.gap = len(self.id_text)  # stands between pieces; merges with nothing
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[token[:i]] << 32 | ranks[token[i:]]): rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int32)
        self.remembered: dict[str, str] = {}

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair of ids makes, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> list[str]:
        """The ids of each piece, in decimal. All pieces share one queue: in each,
        adjacent tokens merge by the lowest rank, the leftmost first, until no
        pair is a token."""
        if not pieces:
            return []
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        gaps = np.concatenate(([0], np.cumsum([len(p) + 1 for p in pieces])))
        ids = self.byte_ids[data]
        ids[gaps] = self.gap
        # The linked list: the token at i is followed by the one at after[i]; -1 in
        # ids marks places that a merge took.
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        after[-1] = len(ids) - 1
        pair = np.append(self.rank_pairs(ids[:-1], ids[1:]), np.int32(-1))
        queue = RankQueue()
        queue.push(pair, np.flatnonzero(pair >= 0))
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # the others are stale: their tokens have changed since
            if len(at) > 1:
                # Of pairs that overlap in a row, such as those of "aaaa", every other one merges.
                starts = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
                turn = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
                at = at[turn % 2 == 0]
            taken = after[at]
            ids[at], ids[taken], pair[taken] = rank, -1, -1
            after[at] = following = after[taken]
            before[following] = at
            changed = np.concatenate((at, before[at]))
            pair[changed] = self.rank_pairs(ids[changed], ids[after[changed]])
            queue.push(pair, changed[pair[changed] >= 0])
        left = ids >= 0
        ends = np.cumsum(left)[gaps].tolist()
        text = [self.id_text[i] if i < self.gap else "" for i in ids[left].tolist()]
        return [" ".join(text[a:b - 1]) for a, b in zip(ends, ends[1:])]

    def encode_texts(self, texts: list[str]) -> list[str]:
        """The ids of each text in decimal, joined by single spaces."""
        if len(self.remembered) > REMEMBERED_CHUNKS:
            self.remembered = {}
        chunks = [CHUNK.findall(text) for text in texts]
        new = list(set().union(*chunks).difference(self.remembered))
        pieces = [PIECE.findall(chunk) for chunk in new]
        merged = iter(self.merge([piece.encode() for own in pieces for piece in own]))
        known = self.remembered
        for chunk, own in zip(new, pieces):
            known[chunk] = " ".join([next(merged) for _ in own])
        out = [" ".join([known[chunk] for chunk in own]) for own in chunks]
        for chunk in new:
            if len(chunk) > LONGEST_REMEMBERED:
                del known[chunk]
        return out

    def encode(self, text: str) -> np.ndarray:
        return id_array(self.encode_texts([text])[0])

    def decode_text(self, ids: str) -> bytes:
        """The bytes of ids as ``encode_texts`` gives them."""
        return b"".join(map(self.token_of.__getitem__, ids.split(" "))) if ids else b""

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class RankQueue:
    """Places by merge rank. Bit h of ``top`` says that ``low[h]`` isn't 0; bit b
    of that, that rank 256 h + b has a bucket."""

    def __init__(self) -> None:
        self.top = 0
        self.low: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Put each place into the bucket of its rank, ``ranks[place]``."""
        own = ranks[places]
        order = np.argsort(own, kind="stable")
        own, places = own[order], places[order]
        cuts = np.flatnonzero(np.append(True, own[1:] != own[:-1])).tolist() if len(own) else []
        for rank, a, b in zip(own[cuts].tolist() if cuts else (), cuts, cuts[1:] + [len(own)]):
            if rank in self.buckets:
                self.buckets[rank].append(places[a:b])
            else:
                self.buckets[rank] = [places[a:b]]
                self.low[rank >> 8] = self.low.get(rank >> 8, 0) | 1 << (rank & 255)
                self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its places in order, which leave the queue."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.low[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        self.low[high] = word & (word - 1)
        if not self.low[high]:
            self.top &= self.top - 1
        return rank, np.unique(np.concatenate(self.buckets.pop(rank)))


def id_array(ids: str) -> np.ndarray:
    return np.fromstring(ids, np.int32, sep=" ")


_encoders: list[tuple[dict[bytes, int], ByteBpe]] = []


def worker_encoder(ranks: Broadcast) -> ByteBpe:
    """This Python worker's encoder; its memory serves all tasks that run here."""
    if not _encoders or _encoders[0][0] is not ranks.value:
        _encoders[:] = [(ranks.value, ByteBpe(ranks.value))]
    return _encoders[0][1]


def broadcast_ranks(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """Read the rank file once and send it to the executors (under 1 MB)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(read_ranks(os.path.join(folder, RANK_FILE)))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every whole text, by ``doc_id``. A missing or empty text
    has none; repeated rows are encoded each."""
    ranks = broadcast_ranks(docs.sparkSession, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_encoder(ranks)
        for batch in in_pieces(batches):
            ids = [id_array(x) for x in bpe.encode_texts([x or "" for x in batch.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole text, decode the ids again, and return the number of
    tokens with SHA-256 digests of the ids (decimal, joined by one space) and of
    the decoded bytes, to compare tokenizer versions or check a stored corpus."""
    ranks = broadcast_ranks(docs.sparkSession, tokenizer_dir)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_encoder(ranks)
        for batch in in_pieces(batches):
            counts, encoded, decoded = [], [], []
            for ids in bpe.encode_texts([x or "" for x in batch.column("text").to_pylist()]):
                counts.append(ids.count(" ") + 1 if ids else 0)
                encoded.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode_text(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of the ``documents`` table."""
    return token_digests(read_table(spark, tables_dir, "documents"))

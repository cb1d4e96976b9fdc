"""Byte-level BPE encoding and decoding.

The merges of a vocabulary are compiled into a finite-state transducer that
reads a piece of text byte by byte.  Where a token ends can depend on a few
bytes that follow, so the transducer guesses every possible token and drops a
guess as soon as the merges contradict it.  Its deterministic states, sets of
live guesses, are built when a text first needs them; the tokens on which all
live guesses agree are emitted at once.

Decoding turns token ids back into text chunk by chunk and holds back the
bytes of a character whose end has not arrived yet.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank a line."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    pairs = (line.value.split() for line in lines if line.value.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class MergeTransducer:
    """Encodes pieces of bytes by lazily built deterministic states.

    ``max_states`` bounds the memory: a full table is emptied and grows
    again, which never changes a result.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 300_000):
        self.ranks, self.max_states = ranks, max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.edges: tuple[dict, dict] = {}, {}
        self.apart: dict[int, bool] = {}
        self._grow_tree()
        self._clear()

    def _grow_tree(self) -> None:
        """A tree of all tokens: ``steps`` leads from a node and a byte to the next node.

        ``ends`` has the token that a node completes, or -1; ``inner`` tells whether longer tokens go on from it.
        """
        self.steps: dict[int, int] = {}
        self.ends, self.inner = array("i", [-1]), bytearray(1)
        nodes = {b"": 0}
        for token in sorted(self.ranks):
            for n in range(1, len(token) + 1):
                part = token[:n]
                if part not in nodes:
                    above = nodes[part[:-1]]
                    self.steps[above << 8 | part[-1]] = nodes[part] = len(self.ends)
                    self.inner[above] = 1
                    self.inner.append(0)
                    self.ends.append(-1)
            self.ends[nodes[token]] = self.ranks[token]

    def _clear(self) -> None:
        self.states: dict[tuple, int] = {}
        self.guesses: list[tuple] = []
        self.arcs: dict[int, tuple[int, bytes]] = {}
        self.finals: list[bytes] = []
        self._state(((-1, 0, ()),))

    def _last_merge(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 40))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, float, float]]:
        """The tokens that stood at one end (0: left, 1: right) of a token while
        it was merged, each with the ranks that began and ended it."""
        token, ended, edge = self.tokens[rank], float("inf"), []
        while len(token) > 1:
            began = self.ranks[token]
            edge.append((token, began, ended))
            token, ended = self._last_merge(token)[side], began
        edge.append((token, -1, ended))
        self.edges[side][rank] = edge
        return edge

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever joins two neighbouring tokens across their border.

        Two edge tokens meet if neither was merged away before the other
        arose.  They then join if their own merge comes before the merges
        that would end them; of two equal merges the left one comes first.
        """
        rank = self.ranks.get
        rights = self.edges[0].get(right) or self._edge(right, 0)
        for a, a_began, a_ended in self.edges[1].get(left) or self._edge(left, 1):
            for b, b_began, b_ended in rights:
                if a_began < b_ended and b_began < a_ended:
                    merged = rank(a + b)
                    if merged is not None and merged < a_ended and merged <= b_ended:
                        return False
        return True

    def _state(self, guesses: tuple) -> int:
        """The number of a state; the low byte is free for the byte read next."""
        number = self.states.get(guesses)
        if number is None:
            number = self.states[guesses] = len(self.guesses) << 8
            self.guesses.append(guesses)
            # Exactly one guess ends a token here: the encoding if the piece ends.
            ended = next((out for _, node, out in guesses if not node), ())
            self.finals.append(b"".join([self.packed[token] for token in ended]))
        return number

    def _arc(self, state: int, byte: int) -> tuple[int, bytes]:
        """The next state and the tokens that are certain once ``byte`` is read."""
        grown, step, ends, inner, apart = [], self.steps.get, self.ends, self.inner, self.apart
        for last, node, out in self.guesses[state >> 8]:
            node = step(node << 8 | byte)
            if node is None:
                continue
            token = ends[node]
            if token >= 0:
                pair = last << 32 | token
                fits = last < 0 or apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._stays_apart(last, token)
                if fits:
                    grown.append((token, 0, (*out, token)))
            if inner[node]:
                grown.append((last, node, out))
        first = grown[0][2]
        agreed = len(first)
        for _, _, out in grown:
            if not agreed:
                break
            while out[:agreed] != first[:agreed]:
                agreed -= 1
        sure = b""
        if agreed:
            grown = [(last, node, out[agreed:]) for last, node, out in grown]
            sure = b"".join([self.packed[token] for token in first[:agreed]])
        arc = self.arcs[state | byte] = self._state(tuple(grown)), sure
        return arc

    def encode_piece(self, piece: bytes) -> bytes:
        """Token ids of one piece, as little-endian unsigned 32-bit integers."""
        if len(self.guesses) > self.max_states:
            self._clear()
            self.apart.clear()
        state, out, known = 0, [], self.arcs.get
        for byte in piece:
            state, sure = known(state | byte) or self._arc(state, byte)
            if sure:
                out.append(sure)
        out.append(self.finals[state >> 8])
        return b"".join(out)


class TextEncoder:
    """Encodes whole texts piece by piece.

    What a short piece encodes to is kept for its next occurrence.  Of the
    pieces kept, the ones not seen for the longest time go first: whenever
    ``max_kept`` new ones have gathered, those not met since the last time are
    dropped.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_kept: int = 150_000):
        self.max_kept = max_kept
        self.transducer = MergeTransducer(ranks)
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces = regex.compile(pattern).findall

    def _piece(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.transducer.encode_piece(piece.encode())
        if len(piece) < 40:
            self.kept[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self.kept) > self.max_kept:
            self.kept, self.older = {}, self.kept
        known = self.kept.get
        return b"".join([known(p) or self._piece(p) for p in self.pieces(text)])


class Utf8Stream:
    """Turns chunks of bytes into text; a character may be cut by a chunk's end.

    The state is the start of a character that is still incomplete.  Bytes
    that can't belong to any character become U+FFFD.
    """

    def __init__(self) -> None:
        self.held = b""

    def feed(self, chunk: bytes) -> str:
        chunk = self.held + chunk
        keep = len(chunk)
        for back in range(1, min(4, len(chunk) + 1)):
            byte = chunk[-back]
            if byte >= 0xC0:  # a first byte: of a character of 2, 3 or 4 bytes
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    keep -= back
                break
            if byte < 0x80:
                break
        self.held = chunk[keep:]
        return chunk[:keep].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


def decode_chunks(ids: bytes, tokens: list[bytes], size: int = 1 << 14) -> Iterator[str]:
    """The text of packed token ids, ``size`` ids at a time."""
    numbers, stream = np.frombuffer(ids, "<u4"), Utf8Stream()
    for at in range(0, len(numbers), size):
        yield stream.feed(b"".join(map(tokens.__getitem__, numbers[at : at + size].tolist())))
    yield stream.close()


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add each whole text's token ids, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  A column already named like
    ``tokens`` is replaced; all others stay.  The vocabulary is sent to every
    executor once: its size is fixed by the tokenizer, not by the corpus.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Each task's own, so that idle workers don't hold its tables.
        encoder = TextEncoder(shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t) if t else b"" for t in texts], dtype=object)

    return documents.withColumn(tokens, ids_of(F.col(text)))


def decode(documents: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids give an empty text."""
    vocabulary = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def text_of(packed: pd.Series) -> pd.Series:
        table = shared.value
        return pd.Series(["".join(decode_chunks(ids, table)) if ids else "" for ids in packed], dtype=object)

    return documents.withColumn(text, text_of(F.col(tokens)))


def unpack(ids: bytes | Iterable[int]) -> list[int]:
    """Packed token ids as a list."""
    return np.frombuffer(ids, "<u4").tolist()

"""Byte-level BPE encoding and decoding in linear time.

Merging pairs step by step takes quadratic time on long pieces.  Here an
Aho-Corasick automaton over the vocabulary (bytes read as Latin-1) finds the
longest token where the last one ended, and a left-to-right walk takes the
longest one that fits its left neighbour, stepping back where none does.
Two tokens fit if merging their joined bytes gives the two tokens again, which
is remembered for each pair; an encoding whose neighbours all fit is the one that merging yields.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Cache, PerWorker, read_small_file, whole_text

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_PAIRS = 1_000_000
NEVER = 1 << 60


class BytePairVocabulary:
    """Tokens by rank, with exact encoding of one piece and of whole texts."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for rank, token in self.bytes_of.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.bytes_of}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.edges: dict[int, dict[bytes, list[tuple[bytes, int]]]] = {-1: {}, 0: {}}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.find_pieces = regex.compile(pattern).findall
        self.pieces = Cache(lambda piece: self.pack(self.encode_piece(piece.encode())))
        self.spaced_words = Cache(self.encode_spaced_word)

    def merge(self, piece: bytes, parts_left: int = 1) -> list[bytes]:
        """Join the neighbours of lowest rank, leftmost first, until so many parts are left or none can be joined."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > parts_left:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at the token's end (side -1) or start (0) while it is merged, each with the rank that absorbs it."""
        known = self.edges[side].get(token)
        if known is None:
            halves = self.merge(token, 2)
            if len(token) == 1:
                known = [(token, NEVER)]
            elif len(halves) > 2:
                known = []  # merging never yields this token
            else:
                inner = self.edge(halves[side], side)
                known = [(token, NEVER), (halves[side], self.ranks[token]), *inner[1:]]
            self.edges[side][token] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two tokens again.

        Merges run by rising rank, so a pair across the border is joined if its
        rank comes before either part is absorbed on its own side; of equal
        ranks the left one goes first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            ends, starts = self.edge(self.bytes_of[left], -1), self.edge(self.bytes_of[right], 0)
            rank = self.ranks.get
            known = self.pairs[left, right] = bool(ends and starts) and not any(
                (joined := rank(a + b)) is not None and joined < a_ends and joined <= b_ends
                for a, a_ends in ends
                for b, b_ends in starts
            )
        return known

    def shorten(self, token: int) -> int | None:
        """The longest shorter token that the token begins with."""
        if token not in self.shorter:
            text = self.bytes_of[token]
            self.shorter[token] = next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, size = piece.decode("latin-1"), len(piece)
        lengths, pairs = self.lengths, self.pairs
        tokens: list[int] = []
        no_way_on = bytearray(size + 1)
        at, last = 0, None
        longest = self.automaton.iter_long(text)  # the longest token at the place where the one before it ends
        token = next(longest)[1]
        while True:
            end = at + lengths[token]
            if not no_way_on[end] and (last is None or pairs.get((last, token)) or self.fits(last, token)):
                tokens.append(token)
                at, last = end, token
                if at == size:
                    return tokens
                if longest is None:
                    longest = self.automaton.iter_long(text, at)
                token = next(longest)[1]
                continue
            longest = None
            token = self.shorten(token)
            if token is None:
                no_way_on[at] = 1
                token = tokens.pop()
                at -= lengths[token]
                last = tokens[-1] if tokens else None

    def pack(self, tokens: list[int]) -> bytes:
        return b"".join([self.packed[t] for t in tokens])

    def encode_spaced_word(self, word: str) -> bytes | None:
        """Ids of a space and the word after it, or None where white space beside the space would change the split."""
        if word.isalpha():  # one piece
            return self.pack(self.encode_piece(b" " + word.encode()))
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return self.spaced_words[word[:-1]] + self.pieces[word[-1]]
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return self.encode_pieces(" " + word)

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.find_pieces(text)))

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers.

        A single space between two visible characters always begins a piece, so
        texts without longer runs of white space around a space are looked up word by word.
        """
        first, *words = text.split(" ")
        if words and (not first or first[-1].isspace()):
            return self.encode_pieces(text)
        words = list(map(self.spaced_words.__getitem__, words))
        return self.encode_pieces(text) if None in words else self.encode_pieces(first) + b"".join(words)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode(docs: DataFrame, rank_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as packed little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty value).  An existing column named
    ``to`` is replaced; all other columns and rows stay as they are.
    """
    vocabulary = PerWorker(docs.sparkSession, BytePairVocabulary, read_small_file(rank_path))

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = vocabulary.get()
        for batch in texts:
            yield pd.Series([own.encode(t or "") for t in batch], dtype=object)

    return docs.withColumn(to, ids(whole_text(text)))


def decode(rows: DataFrame, rank_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give empty bytes."""
    vocabulary = PerWorker(rows.sparkSession, BytePairVocabulary, read_small_file(rank_path))

    @F.pandas_udf("binary")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = vocabulary.get()
        for batch in batches:
            yield pd.Series([own.decode(x or b"") for x in batch], dtype=object)

    return rows.withColumn(to, text(F.col(ids)))

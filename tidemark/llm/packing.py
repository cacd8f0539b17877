"""Packing token sequences of fixed length under several limits at once.

Each sequence has room for so many tokens, so many segments and so many tokens
that carry loss.  A piece's needs and a sequence's remaining room are vectors,
as shares of the limits; the next piece put into a sequence is the one whose
needs have the largest dot product with the room that is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import Cache, PerWorker, read_small_file, whole_text

#: Pieces that wait in a task to be packed together.
POOL = 2048
#: As many as a dict of 2^18 slots takes before it grows.
CACHED_WORDS = 174_000
COLUMNS = ["key", "start", "length", "piece_ids", "row_tokens", "sequence_id", "offset"]
#: ASCII signs, without the apostrophe that can begin a token of letters.
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Byte-level vocabularies write visible Latin-1 characters as they are and the other bytes from U+0100 on.
BYTE_NAMES = [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else "" for b in range(256)]
for _n, _b in enumerate([b for b, name in enumerate(BYTE_NAMES) if not name]):
    BYTE_NAMES[_b] = chr(256 + _n)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class WordTokenizer:
    """Packed ids of whole texts, looked up word by word.

    Vocabularies of this kind drop letter case and white space, and no token crosses white space.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.words: dict[bytes, bytes] = {}
        self.last_words: dict[bytes, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.model = self.tokenizer.model
        self.signs = Cache(lambda signs: b"".join(self.packed[i] for i in self.tokenizer.encode(signs.decode(), add_special_tokens=False).ids))

    def model_letters(self, word: bytes) -> str | None:
        """A word of letters alone as the model sees it: composed, in lower case, one character per byte."""
        if word.isalpha():
            return word.decode()
        text = "".join(map(str.lower, normalize("NFC", word.decode())))
        return "".join(map(BYTE_NAMES.__getitem__, text.encode())) if text.isalpha() else None

    def learn(self, words: set[bytes]) -> None:
        """Keep the ids of new words, taking over those that the last table had."""
        new = []
        for w in words:
            if w in self.last_words:
                self.words[w] = self.last_words[w]
            elif letters := self.model_letters(stem := w.rstrip(SIGNS)):  # signs after a letter are tokens of their own
                ids = self.words.get(stem) or b"".join([self.packed[x.id] for x in self.model.tokenize(letters)])
                self.words[w] = ids if stem == w else ids + self.signs[w[len(stem) :]]
            else:
                new.append(w)
        for w, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.words[w] = b"".join([self.packed[i] for i in found.ids])

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; a full table of words starts anew."""
        words = text.encode().lower().split()
        own = set(words)
        if new := own.difference(self.words):
            if len(self.words) + len(new) > CACHED_WORDS:
                self.last_words, self.words, new = self.words, {}, own
            self.learn(new)
        return b"".join(map(self.words.__getitem__, words))


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add each whole text's token ids and then ``end_id``, packed as little-endian unsigned 32-bit integers.

    A null or empty text has ``end_id`` alone.  An existing column ``to`` is replaced.
    """
    tokenizer = PerWorker(docs.sparkSession, WordTokenizer, read_small_file(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = tokenizer.get()
        for batch in texts:
            yield pd.Series([own.encode(t or "") + end for t in batch], dtype=object)

    return docs.withColumn(to, ids(whole_text(text)))


def fill(needs: np.ndarray) -> Iterator[np.ndarray]:
    """Indices of the pieces of each sequence; ``needs`` has a row for each piece, in shares of the limits."""
    open_rows = np.arange(len(needs))
    while len(open_rows):
        room, chosen, own = np.ones(needs.shape[1]), [], needs[open_rows]
        free = np.ones(len(open_rows), dtype=bool)
        while True:
            fitting = free & (own <= room + 1e-9).all(axis=1)
            if not fitting.any():
                break
            best = int(np.argmax(np.where(fitting, own @ room, -1.0)))
            free[best] = False
            room = room - own[best]
            chosen.append(best)
        yield open_rows[chosen]
        open_rows = open_rows[free]


def _packed(rows: Iterable[tuple], limits: Limits) -> Iterator[pd.DataFrame]:
    """Pieces of ``(key, packed ids, share of loss tokens)`` rows, packed in pools of bounded size."""
    longest = min(limits.tokens, limits.loss_tokens)
    next_id = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
    pool: list[tuple] = []

    def emit(last: bool) -> pd.DataFrame:
        nonlocal next_id, pool
        lengths = np.array([len(p[2]) // 4 for p in pool])
        loss = np.ceil(lengths * np.array([p[4] for p in pool]))
        needs = np.column_stack([lengths / limits.tokens, np.full(len(pool), 1 / limits.segments), loss / limits.loss_tokens])
        out, waiting = [], []
        for chosen in fill(needs):
            if not last and needs[chosen].sum(axis=0).max() < 0.995:
                waiting += [pool[i] for i in chosen]
                continue
            offset = 0
            for i in chosen:
                k, start, piece, total, _ = pool[i]
                out.append((k, start, lengths[i], piece, total, next_id, offset))
                offset += lengths[i]
            next_id += 1
        pool = waiting
        if len(waiting) > POOL // 2:  # many pieces that fill no sequence well: let them go as they are
            return pd.concat([pd.DataFrame(out, columns=COLUMNS), emit(True)])
        return pd.DataFrame(out, columns=COLUMNS)

    for k, x, s in rows:
        total = len(x) // 4
        for start in range(0, total, longest):
            pool.append((k, start, x[4 * start : 4 * (start + longest)], total, min(1.0, max(0.0, s))))
            if len(pool) >= POOL:
                yield emit(False)
    if pool:
        yield emit(True)


def _in_pieces(source: DataFrame, packed: Callable, key: str) -> DataFrame:
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, start long, length long, piece_ids binary, row_tokens long, sequence_id long, offset long"
    return source.mapInPandas(packed, schema).withColumnRenamed("key", key)


def pack(rows: DataFrame, limits: Limits, key: str = "doc_id", ids: str = "token_ids", loss_share: str | None = None) -> DataFrame:
    """Put every token id of every row into exactly one piece of one sequence.

    Texts longer than a sequence are cut into full sequences and a rest.  Tasks
    pack their own rows in pools of bounded size and pass poorly filled
    sequences on to the next pool, so nothing is shuffled or gathered.
    ``loss_share`` names a column with the share of a row's tokens that carry
    loss (null or no column: all of them).  Rows without ids give no piece.

    Returns one row per piece: the key, ``start`` in its row's ids, ``length``,
    ``piece_ids``, ``row_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    share = F.coalesce(F.col(loss_share).cast("double"), F.lit(1.0)) if loss_share else F.lit(1.0)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _packed(((k, x or b"", s) for b in batches for k, x, s in zip(b["key"], b["ids"], b["share"])), limits)

    return _in_pieces(rows.select(F.col(key).alias("key"), F.col(ids).alias("ids"), share.alias("share")), packed, key)


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int, limits: Limits, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``tokenize`` and ``pack`` in one pass, for texts whose tokens all carry loss.

    The ids go into sequences in the worker that makes them.  Returns what ``pack`` returns.
    """
    tokenizer = PerWorker(docs.sparkSession, WordTokenizer, read_small_file(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer.get().encode
        return _packed(((k, encode(t or "") + end, 1.0) for b in batches for k, t in zip(b["key"], b["text"])), limits)

    return _in_pieces(docs.select(F.col(key).alias("key"), whole_text(text).alias("text")), packed, key)

"""What several corpus operators share: reading tables, hash splits, bounded samples, shipped objects."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


@lru_cache(maxsize=8)
def _shared(context: SparkContext) -> None:
    library = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    parent, name = os.path.split(library)
    context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), name), "zip", parent, name))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; the library goes to the executors along with it, as they may not have it installed.

    Unless the session says otherwise, whole texts then reach Python workers in
    batches of ``BATCH_BYTES``, which bounds what a worker holds at once.
    """
    _shared(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_split(key: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the key's text leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def whole_text(column: str) -> Column:
    """The text with bytes that are not UTF-8 replaced, so that Python workers can read every row."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def bounded_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by the hash of ``key``; null labels are left out.

    One pass counts the classes from the narrow columns; a hash threshold per
    class then picks the rows without a shuffle.  A class with fewer rows comes whole.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    share = reduce(
        lambda c, r: F.when(F.col(label) == r[0], F.lit(min(1.0, per_class / r["count"]))).otherwise(c),
        counts,
        F.lit(0.0),
    )
    return rows.where(place < share)


def read_small_file(path: str) -> bytes:
    """A vocabulary file, read where the job is planned and then sent to the executors."""
    with open(path, "rb") as f:
        return f.read()


def tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PerWorker:
    """Builds an object once in each Python worker from bytes that are broadcast to it."""

    def __init__(self, spark: SparkSession, build: Callable[[bytes], object], data: bytes):
        self.build, self.data = build, spark.sparkContext.broadcast(data)

    def get(self):
        return _built(self.build, self.data.value)


@lru_cache(maxsize=4)
def _built(build, data):
    return build(data)


CACHED_TEXTS = 300_000
LONGEST_CACHED = 48


class Cache(dict):
    """A function's values by text.  When full it starts anew, and takes over what is asked for again from its last filling."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.last = compute, {}

    def __missing__(self, text):
        value = self.last[text] if text in self.last else self.compute(text)
        if len(text) <= LONGEST_CACHED:
            if len(self) >= CACHED_TEXTS:
                self.last = dict(self)
                self.clear()
            self[text] = value
        return value


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)

"""User-function transforms keep their declared schema, also when empty."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import PySparkException

from tidemark.functions import transforms

OUT = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


def test_table_transform_conforms(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "id string, n int")
    b = spark.createDataFrame([("x",)], "id string")
    out = transforms.table_transform(lambda l, r: l.join(r, "id").select("n", "id"), OUT, a, b)
    assert out.schema == OUT
    assert [tuple(r) for r in out.collect()] == [("x", 1)]
    empty = transforms.table_transform(lambda l, r: l.join(r, "id").where(F.lit(False)), OUT, a, b)
    assert empty.schema == OUT and empty.count() == 0
    with pytest.raises(PySparkException):
        transforms.table_transform(lambda l, r: l.select("id", F.lit("x").alias("n")), OUT, a, b).collect()


def test_series_transform_types(spark):
    df = spark.createDataFrame([(1.5, 2.0), (None, 3.0)], "price double, size double")
    out = transforms.series_transform(df, lambda d: d.price * d.size, T.DoubleType(), "notional")
    assert out.schema == T.StructType([T.StructField("notional", T.DoubleType())])
    assert [r.notional for r in out.collect()] == [3.0, None]
    empty = transforms.series_transform(df.where(F.lit(False)), lambda d: d.price, T.StringType(), "p")
    assert empty.count() == 0 and empty.schema["p"].dataType == T.StringType()


def test_pandas_series(spark):
    double = transforms.pandas_series(lambda s: s * 2, T.DoubleType())
    df = spark.createDataFrame([(1.0,), (2.5,)], "x double")
    out = transforms.series_transform(df, lambda d: double(d.x), T.DoubleType(), "y")
    assert sorted(r.y for r in out.collect()) == [2.0, 5.0]
    assert isinstance(pd.Series([1.0]) * 2, pd.Series)

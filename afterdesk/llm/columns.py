"""Building blocks for column expressions."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text``, treating null as empty."""
    return null_to_empty(text).cast("binary")


def draw(seed: int, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a uniform value in [0, 1) that is stable on task retry."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Each pass doubles the range that an element covers. Appending to an accumulator instead would
    take time quadratic in the array length.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(exponents, values, scan_step)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already sets a limit.

    Spark's default suits narrow rows; with text it makes each worker hold hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2MB")


def make_arrow_udf(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose batch size is capped by :func:`limit_batch_bytes`."""
    limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(func, return_type)


def map_texts(
    func: Callable[[bytes], Any], text: Column | str, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using an Arrow UDF."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(value.as_py()) for value in texts), return_type, size=len(texts)
        )

    return make_arrow_udf(map_batch, from_arrow_type(return_type))(utf8_bytes(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

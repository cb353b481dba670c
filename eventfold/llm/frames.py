"""Shared pieces of the text operators: columns computed in Arrow batches, id filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Bits of an id filter: 2^23 bits are 1 MiB, whatever the number of ids.
FILTER_BITS = 1 << 23
# Bits in each bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768
# Bytes of an Arrow batch that are worked on at a time, which bounds a Python worker's memory.
SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``SLICE_BYTES`` each."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def add_columns(df: DataFrame, ddl: str, compute: Callable[[pa.RecordBatch], list], drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the columns of ``ddl``, which ``compute`` derives from each Arrow batch.

    ``compute`` returns one sequence per new column, each as long as the batch.
    Existing columns of the same names are replaced; columns in ``drop`` are read
    but not returned.
    """
    new = T.StructType.fromDDL(ddl)
    kept = [f for f in df.schema.fields if f.name not in new.names and f.name not in drop]
    types = to_arrow_schema(new).types
    names = [f.name for f in kept] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [pa.array(c, type=t) for c, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + made, names=names)

    return df.mapInArrow(run, T.StructType(kept + new.fields))


def set_apart(df: DataFrame, column: str) -> DataFrame:
    """(others, ``column``): all other columns in one, so that an operator's new columns can't clash with them."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns) if c != column]
    return df.select(F.struct(F.lit(0).alias("always"), *others).alias("others"), F.col(f"`{column}`"))


def put_back(apart: DataFrame, column: str, columns: list[str]) -> DataFrame:
    """The original columns of a frame that ``set_apart`` made."""
    return apart.select(*[F.col(f"`{c}`" if c == column else f"others.c{i}").alias(c) for i, c in enumerate(columns)])


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty, without decoding them."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


class IdFilter:
    """A bitmap of fixed size that answers "may this id be in the set?".

    It never misses an id of the set and may let others pass, so it only saves
    work ahead of an exact join; correctness never depends on its size.
    """

    def __init__(self, ids: DataFrame, column: str):
        slot = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1  # Spark numbers bits from 1
        rows = (ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        self._bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for bucket, bits in rows:
            at = (bucket - 1) * (BITMAP_BITS // 8)
            self._bits[at:at + len(bits)] |= np.frombuffer(bytes(bits), dtype=np.uint8)

    def may_contain(self, ids: np.ndarray) -> np.ndarray:
        """For each 64-bit signed id, whether it may be in the set."""
        slot = np.mod(ids, FILTER_BITS)
        return (self._bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 != 0


def joined_sha256(values: Column) -> Column:
    """Lower-case hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.concat_ws(",", values), 256)

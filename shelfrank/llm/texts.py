"""Computing columns from texts in Python, with all other columns passed on untouched."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS = 1000      # computed at a time, which bounds what is held beside the texts


class Kept:
    """What a Python worker keeps from one task to the next: one object at most.

    Workers serve task after task, also of later stages. An object that takes long to build or
    learns from its texts is worth keeping for the next task of its stage, but must not take
    memory from stages that have no use for it.
    """

    key: Hashable = None
    value: Any = None

    @classmethod
    def get(cls, key: Hashable, make: Callable[[], Any]) -> Any:
        """The object kept under ``key``, else a new one, which replaces any other."""
        if cls.key != key:
            cls.key = cls.value = None
            cls.key, cls.value = key, make()
        return cls.value


def map_texts(docs: DataFrame, keep: list[str], text_col: str, added: str,
              start: Callable[[], Callable[[pa.Array], list[pa.Array]]], kept: Hashable = None) -> DataFrame:
    """The columns ``keep`` of every row and the columns ``added`` (a DDL schema).

    ``start`` runs once in each task and returns the function that computes the added columns
    of a batch from its texts. It may use what ``Kept`` has under the key ``kept``. Rows travel as Arrow batches, so ids keep all their digits
    beside nulls.
    """
    read = list(dict.fromkeys([*keep, text_col]))
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(added)])
    names = schema.names

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if Kept.key != kept:
            Kept.key = Kept.value = None
        of_texts = start()
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                columns = [part.column(read.index(name)) for name in keep]
                yield pa.RecordBatch.from_arrays([*columns, *of_texts(part.column(read.index(text_col)))], names)

    return docs.select(*read).mapInArrow(compute, schema)


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of the texts."""
    return texts.cast(pa.binary()).to_pylist()

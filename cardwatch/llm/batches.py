"""Run a function over the texts of a DataFrame in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once.  One longer text is handled alone.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts, or lists, hold at most ``limit`` bytes, or items, together."""
    start, held, texts = 0, 0, batch.column(column)
    sizes = pc.list_value_length(texts) if pa.types.is_list(texts.type) else pc.binary_length(texts)
    for i, size in enumerate(sizes.to_pylist()):
        if i > start and held + (size or 0) > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(docs: DataFrame, fields: StructType,
                      start: Callable[[], Callable[..., list]], column: str = "text",
                      more: tuple[str, ...] = (), limit: int = SLICE_BYTES) -> DataFrame:
    """Append ``fields``, computed from the texts, to all columns of ``docs``.

    ``start`` runs once in each task and returns the function that maps a column
    of texts (nulls included), and the columns ``more``, to one list or array for each
    field.  A column of ``docs`` that has the name of a new one (in any case) is replaced.
    At most ``limit`` bytes of the column are handled at once, unless one text has more.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if f.name.lower() not in new]
    names = [f.name for f in kept]
    source = next(f.name for f in docs.schema if f.name.lower() == column.lower())
    out = StructType(kept + [StructField(f.name, f.dataType, True) for f in fields])
    types = [f.type for f in to_arrow_schema(StructType(list(fields)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, source, limit):
                made = work(part.column(source), *map(part.column, more))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *arrays],
                                                 names=[*names, *(f.name for f in fields)])

    return docs.mapInArrow(run, out)

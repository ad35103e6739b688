"""Computing one result column from whole texts on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedmill.executors import ship_by_value

ship_by_value(__name__)

# Texts handed over together; bounds what a worker holds besides its batch.
TEXTS_AT_ONCE = 128

Work = Callable[[Sequence[str | None]], Sequence[object]]


def with_result(df: DataFrame, text: str, into: str, kind: str, start: Callable[[], Work]) -> DataFrame:
    """Add column ``into`` of SQL type ``kind``, replacing one of that name.

    ``start`` runs once in every task and returns the function that turns a few
    texts into as many values; struct values are dictionaries.
    """
    others = [c for c in df.columns if c.lower() != into.lower()]
    result = T.StructType.fromDDL(f"result {kind}")[0].dataType
    arrow = to_arrow_type(result)
    at = others.index(text)

    def run(batches):
        work = start()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                values = pa.array(work(part.column(at).to_pylist()), arrow)
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*others, into])

    schema = T.StructType([*[df.schema[c] for c in others], T.StructField(into, result)])
    return df.select(*[F.col(f"`{c}`") for c in others]).mapInArrow(run, schema)

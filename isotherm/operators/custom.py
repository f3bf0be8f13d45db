"""User functions over tables.

* ``apply_rows`` runs a per-row Python function that may keep, change or
  reject each row. Rows travel to Python in Arrow batches (``mapInArrow``);
  the per-row call is the user's code, so this is the slow path and only
  used where a caller supplies arbitrary logic.
* ``reduce_by_key`` folds each key's values with an associative and
  commutative function in two phases: a partial fold inside each task, with
  a bounded number of keys held at once, then a final fold per key over the
  partial results. A hot key therefore reaches the final phase as one
  partial value per task rather than as all of its rows.

Both exchange Arrow record batches with Python directly (``mapInArrow``,
``applyInArrow``) so NaN readings stay NaN instead of turning into NULL.

A user function travels to the Python workers with the task. Functions
defined in this package are shipped by value, so the workers need no copy of
the package; a caller's own function must be importable on the workers (or
be defined in ``__main__`` or a closure), as with any PySpark function.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keys held in one task's partial fold before they are flushed downstream.
PARTIAL_FOLD_MAX_KEYS = 100_000


def _ship_by_value(f: Callable) -> None:
    """Pickle functions of this package by value, so that workers without the
    package installed can still run them."""
    from pyspark import cloudpickle
    module = sys.modules.get(getattr(f, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)


def apply_rows(df: DataFrame, f: Callable[[dict], Any], schema: StructType | str) -> DataFrame:
    """Apply ``f`` to every row (given as a dict of column values).

    ``f`` returns ``None`` to drop the row, or the output row as a tuple,
    list or dict matching ``schema``.
    """
    _ship_by_value(f)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                res = f(row)
                if res is None:
                    continue
                out.append(res if isinstance(res, dict) else dict(zip(names, res)))
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def reduce_by_key(df: DataFrame, keys: list[str], values: list[str],
                  f: Callable[[tuple, tuple], tuple], schema: StructType | str) -> DataFrame:
    """Fold each key's value tuples with ``f`` (associative and commutative).

    ``schema`` describes the output: the key columns followed by the value
    columns. The result does not depend on row order or partitioning beyond
    floating-point rounding.
    """
    _ship_by_value(f)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()
    arrow_schema = to_arrow_schema(out_schema)
    nk = len(keys)

    def flush(acc: dict) -> pa.RecordBatch:
        rows = [dict(zip(names, list(k) + list(v))) for k, v in acc.items()]
        return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for batch in batches:
            cols = [batch.column(c).to_pylist() for c in keys + values]
            for rec in zip(*cols):
                k, v = rec[:nk], rec[nk:]
                acc[k] = f(acc[k], v) if k in acc else v
            if len(acc) >= PARTIAL_FOLD_MAX_KEYS:
                yield flush(acc)
                acc = {}
        if acc:
            yield flush(acc)

    def final(table: pa.Table) -> pa.Table:
        cols = [table.column(c).to_pylist() for c in keys + values]
        recs = list(zip(*cols))
        folded = reduce(f, [r[nk:] for r in recs])
        row = dict(zip(names, list(recs[0][:nk]) + list(folded)))
        return pa.Table.from_pylist([row], schema=arrow_schema)

    partials = df.select(*keys, *values).mapInArrow(partial, out_schema)
    return partials.groupBy(*keys).applyInArrow(final, out_schema)

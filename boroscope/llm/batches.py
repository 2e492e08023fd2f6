"""Run NumPy code on a task's Arrow batches with low, stable memory usage."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, struct
from pyspark.sql.types import StructType

from boroscope.llm.spans import sizes_to_offsets, find_run_starts
from boroscope.operators.columns import quoted_col

SLICE_BYTES = 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that crosses this limit; the headroom usually keeps it to one slice.
_BATCH_BYTES = SLICE_BYTES * 7 // 8
_ROW_OVERHEAD_BYTES = 64

Built = TypeVar("Built")


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a small batch size suited to text data.

    By default Spark sends tens of megabytes per batch and buffers them off-heap. The result is
    evaluated lazily, so the batch size stays set in the session config. A value that the user has
    already configured is not overridden.
    """
    conf = rows.sparkSession.conf
    if not conf.get(BATCH_BYTES_CONFIG_KEY, None):
        conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return rows.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``SLICE_BYTES`` of a text or array column.

    Arrays derived from a text are many times larger than the text itself. Rows are never split,
    so a slice can exceed the limit by one row.
    """
    for batch in batches:
        starts = find_run_starts(
            sizes_to_offsets(_estimate_row_sizes(batch[column]))[:-1] // SLICE_BYTES
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain about 100 MB of unused memory.
            pa.default_memory_pool().release_unused()


def _estimate_row_sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start or pending and pending[-1][key][0] != batch[key][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def together(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """Repartition by ``key`` and sort within partitions so that each group is contiguous."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def pack_columns(
    rows: DataFrame, without: Iterable[str] = (), columns: Sequence[str] | None = None
) -> Column:
    """Pack input columns into a struct to avoid name collisions with an operator's own columns."""
    excluded = {name.lower() for name in without}
    names = rows.columns if columns is None else columns
    return struct(*(quoted_col(name) for name in names if name.lower() not in excluded))


def sanitize_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, as Spark strings may hold invalid bytes."""
    return make_valid_utf8("text").alias("text")


def map_texts(
    rows: DataFrame,
    func: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    added_schema: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns in ``added_schema``, computed by ``func`` from ``text`` or ``inputs``.

    New columns replace existing ones with the same name. Only the columns in ``keep`` (default:
    all) are passed through; omitting ``text`` avoids serializing it back from Python.
    """
    fields, inputs = StructType.fromDDL(added_schema), inputs or [sanitize_utf8_text()]
    output_names = fields.names
    input_names = [f"input_{index}" for index in range(len(inputs))]
    input_df = rows.select(pack_columns(rows, output_names, keep), *inputs).toDF(
        "row", *input_names
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_names[0]):
            columns = func(*(batch[name] for name in input_names))
            yield pa.record_batch(
                {"row": batch["row"], **{name: columns[name] for name in output_names}}
            )

    schema = StructType([input_df.schema["row"], *fields])
    return map_batches(input_df, append_columns, schema).select("row.*", *output_names)


class WorkerSingleton(Generic[Built]):
    """An object initialized lazily, once per Python worker, from broadcast factory arguments."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *recipe: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"recipe": recipe})

    def get(self) -> Built:
        """Return this worker's instance, which is reused across tasks along with its caches."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["recipe"])
        return state["built"]

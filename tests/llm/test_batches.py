import pyarrow as pa
from pyspark.sql.functions import lpad

from boroscope.llm.batches import BATCH_BYTES_CONFIG_KEY, SLICE_BYTES, map_batches
from tests.rows import collect_sorted_tuples

TEXT_BYTES, ROWS = 10_000, 1_000


def measure_batch_bytes(session):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    texts = session.range(ROWS, numPartitions=1).select(lpad("id", TEXT_BYTES, "x"))
    return [
        num_rows * TEXT_BYTES
        for (num_rows,) in collect_sorted_tuples(
            map_batches(texts, count_batch_rows, "rows long")
        )
    ]


def test_limits_batch_size_to_slice_bytes_by_default(spark):
    batch_sizes = measure_batch_bytes(spark.newSession())
    assert sum(batch_sizes) == ROWS * TEXT_BYTES
    assert max(batch_sizes) <= SLICE_BYTES


def test_respects_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    assert measure_batch_bytes(session) == [ROWS * TEXT_BYTES]

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bedpulse.llm.queries import TOKENIZER_FILE
from bedpulse.llm.tasks import MEGABYTE, map_partitions, map_texts
from bedpulse.llm.tokens import Encoder, vocabulary_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_texts(spark):
    """Yield 30 MB of text in one partition, with the session's Arrow batch byte limit unset."""
    spark.conf.unset(BATCH_BYTES_SETTING)
    text = F.rpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    yield spark.range(0, 300, numPartitions=1).select(text)
    spark.conf.unset(BATCH_BYTES_SETTING)


def batch_sizes(df) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield {"size": [sum(map(len, batch["text"].to_pylist()))]}

    return [
        row.size for row in map_partitions(df, measure_batches, "size bigint").collect()
    ]


def test_map_partitions_limits_batch_size_without_data_loss(long_texts):
    sizes = batch_sizes(long_texts)
    assert sum(sizes) == 30_000_000 and max(sizes) <= 8 * MEGABYTE


def test_map_texts_limits_batch_size(long_texts):
    def get_buffer_size(texts):
        return pa.repeat(texts.get_total_buffer_size(), len(texts))

    sizes = [
        row[0]
        for row in long_texts.select(
            map_texts(F.col("text"), get_buffer_size, "bigint")
        ).collect()
    ]
    assert len(sizes) == 300 and max(sizes) <= 8 * MEGABYTE


def test_uses_session_batch_limit_without_splitting_oversized_texts(spark, long_texts):
    spark.conf.set(BATCH_BYTES_SETTING, 1000)
    assert batch_sizes(long_texts) == [100_000] * 300


def test_encoding_short_text_allocates_little_memory_with_large_word_cache():
    encoder = Encoder(vocabulary_path(TOKENIZER_FILE))
    pool = pa.default_memory_pool()
    short_text = pa.array([" 299999 7 unseen 7"])
    expected = encoder.encode(short_text).values.tolist()
    encoder.encode(pa.array([" ".join(map(str, range(300_000)))]))

    bytes_before = pool.total_bytes_allocated()
    assert encoder.encode(short_text).values.tolist() == expected
    assert pool.total_bytes_allocated() - bytes_before < 16 * MEGABYTE

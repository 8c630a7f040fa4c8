"""Read and publish bed events using a Kafka topic or a directory of archived topic records.

Kafka requires Spark's `spark-sql-kafka-0-10` package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_to_utc_ntz
from bedpulse.operators.numbering import row_index_in_partition
from bedpulse.schemas import BED_TOPIC
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import stream_table


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` are passed to Spark's Kafka connector and override the defaults."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the latest offsets, or resume from the checkpoint if one exists."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": "100000000",
            # Split a hot topic partition across multiple tasks.
            "maxRecordsPerPartition": "500000",
        }
        records = (
            spark.readStream.format("kafka")
            .options(**{**defaults, **self.options})
            .load()
        )
        return records.select(
            F.col("partition").cast("bigint").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            timestamp_to_utc_ntz(F.col("timestamp")).alias("logged_at"),
            F.col("value").alias("payload"),
        )

    def publish(self, records: DataFrame, label: str = "") -> Report:
        """Publish each `payload` at least once; the broker cannot deduplicate by `label`.

        Records have no key, so a high-volume hospital is spread across all topic partitions.
        """
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }
        observation = Observation()
        values = records.selectExpr("payload AS value").observe(
            observation, F.count("*").alias("rows")
        )
        values.write.format("kafka").options(**{**defaults, **self.options}).mode(
            "append"
        ).save()
        return observation.get


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Published records keep their source row's `source_id`.

    Records that originate from a poll also keep its `collector_id` and `fetched_at`.
    """

    location: str
    kept_open: Table | None = field(default=None, compare=False, repr=False)

    def table(self, spark: SparkSession) -> Table:
        schema = f"{BED_TOPIC}, source_id bigint, collector_id bigint, fetched_at timestamp_ntz"
        return self.kept_open or Table(spark, self.location, schema, staged=True)

    def opened(self, spark: SparkSession) -> "FolderTopic":
        """Return a copy that reuses its table handle to avoid a file listing on every publish.

        The caller must be the topic's only publisher.
        """
        return FolderTopic(self.location, self.table(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records as files arrive. Published records become visible on commit."""
        return stream_table(spark, self.location, BED_TOPIC)

    def publish(self, records: DataFrame, label: str = "") -> Report:
        """Append records atomically, skipping the write if `label` was already published.

        Each task of each publish writes to its own topic partition, starting at offset 0.
        """
        table = self.table(records.sparkSession)
        metadata_columns = {
            "topic_partition": F.spark_partition_id()
            + (table.commits.last().number << 32),
            "topic_offset": row_index_in_partition(),
            "logged_at": timestamp_to_utc_ntz(F.current_timestamp()),
        }
        return table.append(records.withColumns(metadata_columns), label)

    def published(self, spark: SparkSession) -> DataFrame:
        """Read all committed records."""
        return self.table(spark).read()


Topic = KafkaTopic | FolderTopic


def resolve_topic(location: str) -> Topic:
    """Return a `KafkaTopic` for a Kafka URL, or a `FolderTopic` for any other location.

    Kafka URLs have the form `kafka://host:port[,host:port]/name[?option=value]`.
    """
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(location)
    return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))

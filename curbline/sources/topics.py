"""Message topics backed by Kafka or by a directory.

Both backends publish rows of ``topic`` and ``payload`` as unkeyed messages, and read a topic as a
stream of ``message_id``, ``ts`` and ``payload``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.sources.loads import LoadLedger, compute_fingerprint
from curbline.sources.store import PartLog
from curbline.sources.wire import CAB

# The topics that cabs and riders publish to.
CAB_TOPIC = "driver-request"
RIDER_TOPIC = "customer-request"

KAFKA_SCHEME = "kafka://"
TOPIC_SCHEMA = "message_id long, ts timestamp, payload string"

# Message ids pack the offset into the high bits, the Kafka partition or load id into the low bits.
MAX_PARTITIONS = 2**16
MAX_LOADS = 2**12


def topic_of_role() -> Column:
    """Map a row's ``role`` to its destination ``topic``."""
    return F.when(F.col("role") == CAB, CAB_TOPIC).otherwise(RIDER_TOPIC).alias("topic")


def decode_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, dropping the key. Ids are stable across retries."""
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("payload"),
    )


def encode_records(messages: DataFrame, load: int) -> DataFrame:
    """Convert messages to unkeyed Kafka records with ``load`` as a record header."""
    header = F.struct(
        F.lit("load").alias("key"), F.lit(str(load).encode()).alias("value")
    )
    return messages.select(
        "topic", F.expr("payload AS value"), F.array(header).alias("headers")
    )


class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath.

    ``options``, such as ``startingOffsets`` or security settings, are passed through to the
    connector. Publishing requires ``ledger``, a directory for tracking completed loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
        ledger: str | None = None,
    ):
        self._spark = spark
        self._ledger = ledger and LoadLedger(spark, ledger)
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(
        self, messages: DataFrame, load: int = 0, identity: str | None = None
    ) -> None:
        """Like :meth:`FolderTopics.publish`, but at-least-once: partial loads are fully resent."""
        if not self._ledger:
            raise ValueError("publishing to Kafka needs a ledger folder")
        identity = identity or compute_fingerprint(messages)
        self._ledger.admit(load, identity)
        if not self._ledger.is_finished(load, identity):
            encode_records(messages, load).write.save(format="kafka", **self._options)
            self._ledger.mark_finished(load, identity)

    def subscribe(self, topic: str) -> DataFrame:
        """Read a topic as a stream."""
        records = self._spark.readStream.load(
            format="kafka", subscribe=topic, **self._options
        )
        return decode_records(records)


class FolderTopics:
    """Topics stored as Parquet files under ``<path>/load=<n>/topic=<name>``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ledger = LoadLedger(spark, path)
        self._loads = PartLog(spark, path, f"{TOPIC_SCHEMA}, topic string")

    def publish(
        self, messages: DataFrame, load: int = 0, identity: str | None = None
    ) -> None:
        """Write the messages exactly once; republishing the same ``load`` is a no-op.

        Reusing a load id with a different ``identity`` (default: the messages' fingerprint) raises
        an error. ``message_id`` and ``ts`` are preserved if present and generated otherwise. Extra
        columns are also stored, for lineage.
        """
        self._ledger.admit(load, identity or compute_fingerprint(messages))
        if "message_id" not in messages.columns:
            if not 0 <= load < MAX_LOADS:
                raise ValueError(
                    f"messages without ids need a load from 0 to {MAX_LOADS - 1}"
                )
            message_id = F.monotonically_increasing_id() * MAX_LOADS + load
            messages = messages.withColumn("message_id", message_id)
        if "ts" not in messages.columns:
            messages = messages.withColumn("ts", F.current_timestamp())
        self._loads.append(load, messages, partition_by=["topic"])

    def subscribe(self, topic: str) -> DataFrame:
        """Read a topic as a stream."""
        pattern = f"{self._loads.folder('*')}/topic={topic}"
        return self._spark.readStream.schema(TOPIC_SCHEMA).parquet(pattern)

    def read(self, schema: str = TOPIC_SCHEMA) -> DataFrame:
        """Read all stored messages with the columns in ``schema`` plus ``topic``."""
        messages = self._spark.read.schema(f"{schema}, topic string").parquet(
            self._loads.path
        )
        return messages.drop(self._loads.column)


Topics = KafkaTopics | FolderTopics


def open_topics(
    spark: SparkSession,
    location: str,
    options: Mapping[str, str] | None = None,
    ledger: str | None = None,
) -> Topics:
    """Open topics at ``kafka://host:port[,host:port]`` or in a directory (with its own ledger)."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME), options, ledger)
    return FolderTopics(spark, location)

"""Quarantine invalid purchase messages and derive a stream of high-value purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.combine import union_by_name
from weirhouse.operators.json_decoding import decode_object
from weirhouse.streaming.sinks import Stream, start_file_sink, start_multi_table_sink
from weirhouse.streaming.topics import (
    POSITION_COLUMNS,
    decode_topic,
    encode_messages,
    read_published,
    get_rejection_reason,
)
from weirhouse.warehouse.stored import StoredTable

TOPIC = "purchases"
HIGH_VALUE_TOPIC = "high_value_purchases"

PURCHASE_SCHEMA = "username string, currency string, amount double"
REQUIRED_FIELDS = ("username", "currency", "amount")


def start_quarantine(
    messages: Stream, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write valid, parsed purchases to ``accepted`` and the rest to ``quarantine`` with their raw value and a reason.

    This surfaces schema drift, such as a producer renaming ``amount`` to ``amount_pennies``, instead of yielding nulls.
    """
    validated_df = decode_topic(messages, TOPIC, PURCHASE_SCHEMA).withColumn(
        "reason", get_rejection_reason(REQUIRED_FIELDS)
    )

    def split_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        is_accepted = col("reason").isNull()
        return {
            "accepted": batch_df.filter(is_accepted).select(
                *POSITION_COLUMNS, *REQUIRED_FIELDS
            ),
            "quarantine": batch_df.filter(~is_accepted).select(
                *POSITION_COLUMNS, "reason", "msg_key", "msg_value"
            ),
        }

    return start_multi_table_sink(validated_df, folder, split_batch, every=every)


def read_purchase_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Union the accepted and quarantine tables, returning each message's ``status`` and, if accepted, its values."""
    accepted_df = (
        StoredTable(spark, f"{folder}/accepted")
        .read()
        .withColumn("status", lit("accepted"))
    )
    quarantined_df = (
        StoredTable(spark, f"{folder}/quarantine")
        .read()
        .select(*POSITION_COLUMNS, col("reason").alias("status"))
    )
    return union_by_name([quarantined_df, accepted_df])


def recovered_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Recover purchases that were quarantined only because they have ``amount_pennies`` instead of ``amount``."""
    missing_amount_df = (
        StoredTable(spark, f"{folder}/quarantine")
        .read()
        .filter(col("reason") == "missing_amount")
    )
    return (
        decode_object(
            missing_amount_df,
            "msg_value",
            "username string, currency string, amount_pennies bigint",
        )
        .filter(col("amount_pennies").isNotNull())
        .select(
            *POSITION_COLUMNS,
            "username",
            "currency",
            (col("amount_pennies") / 100).alias("amount"),
        )
    )


def start_high_value(
    messages: Stream,
    folder: str,
    above: float = 20.0,
    partitions: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Publish purchases whose amount exceeds the ``above`` threshold, regardless of currency.

    Each message keeps its original key and carries its source partition and offset as headers.
    """
    purchases_df = decode_topic(
        messages, TOPIC, "currency string, amount double"
    ).filter(col("amount") > above)
    fields = {"currency": "currency", "amount": "amount"}
    encoded_df = encode_messages(
        purchases_df,
        HIGH_VALUE_TOPIC,
        fields,
        key="msg_key",
        partitions=partitions,
        headers=POSITION_COLUMNS,
    )
    return start_file_sink(encoded_df, folder, every=every)


def read_high_value_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published purchases with the partition and offset of each source message."""
    published_df = read_published(
        spark, folder, {"partition_no": "int", "msg_offset": "bigint"}
    )
    purchase = from_json("msg_value", "currency string, amount double")
    decoded_df = published_df.withColumn("purchase", purchase)
    return decoded_df.select(
        *POSITION_COLUMNS, col("msg_key").alias("username"), "purchase.*"
    )

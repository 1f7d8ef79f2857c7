"""Erasing shoppers' data from everything that ingest keeps: activity table, message archive and rejects.

Each table is published as a new version without the data.  Readers take the newest version; deleting
the older version folders is left to the operator, as nothing is deleted here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions.times import utc_date
from clickledger.operators import messages as msg
from clickledger.operators import upsert
from clickledger.session import stored
from clickledger.sinks.files import VersionedTable, write_archive

ID = schemas.MESSAGE_ID


def names_shopper(users: list[int]) -> Column:
    """True for decoded messages of the given shoppers, with ``key`` and ``value`` beside the decoded fields.

    An accepted message names its userId, any message the shopper in its key ``u:<id>``, and a rejected one
    every number in its text.
    """
    number = "(?<![0-9])(?:" + "|".join(map(str, users)) + ")(?![0-9])"
    by_key = F.coalesce(F.col("key").cast("string").isin([f"u:{u}" for u in users]), F.lit(False))
    in_text = F.coalesce(F.col("value").cast("string").rlike(number), F.lit(False))
    return by_key | F.when(F.col("reason").isNull(), F.col("userId").isin(users)).otherwise(in_text)


def erase(envelopes: DataFrame, store: DataFrame, users: list[int], root: str, topic: str = schemas.MAIN_TOPIC) -> DataFrame:
    """Publish archive, rejects and activity table below ``root`` without the given shoppers; returns the activity table.

    It is the table that the remaining messages make of the remaining rows of ``store``: where an erased
    activity had replaced another shopper's, that one returns.
    """
    if not users:
        raise ValueError("no shoppers to erase")
    spark = envelopes.sparkSession
    env = envelopes.select(*schemas.ENVELOPE_COLUMNS).withColumnRenamed("timestamp", "broker_time")
    decoded = msg.decode_messages(env, keep=[*ID, "key", "value", "broker_time"])
    kept = stored(decoded.where(~names_shopper(users)), "kept-messages")
    archive = kept.select("key", "value", *ID, F.col("broker_time").alias("timestamp"), utc_date(F.col("broker_time")).alias("archive_date"))
    VersionedTable(spark, f"{root}/archive").publish(archive, writer=write_archive)
    rejects = kept.where(F.col("reason").isNotNull()).select(*ID, F.col("value").cast("string").alias("value"), "reason").dropDuplicates(ID)
    VersionedTable(spark, f"{root}/rejects").publish(rejects, writer=lambda df, path: df.write.parquet(path))
    rows = msg.storage_mapping(msg.drop_invalid(kept.where(F.col("topic") == topic)), keep=["partition", "offset"])
    table = VersionedTable(spark, f"{root}/activities")
    table.publish(upsert.merge_into_store(store.where(~F.col("user_id").isin(users)), upsert.resolve_activities(rows)))
    return table.read(schemas.ACTIVITY_STORE)

"""Operators on message envelopes: projection, decoding, acceptance and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions import decode as dec

ID = schemas.MESSAGE_ID


def message_project(envelopes: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text beside topic, partition and offset."""
    return envelopes.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset",
    )


def decode_messages(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every envelope with ``reason`` and the nine decoded wire fields.

    ``keep`` names envelope columns to carry (topic, partition, offset by default).
    """
    keep = list(ID) if keep is None else keep
    return dec.decode(envelopes, dec.as_text(F.col("value")), keep=keep)


def drop_invalid(decoded: DataFrame) -> DataFrame:
    """Accepted records only; bad records are skipped and the stream carries on."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def reject_rows(envelopes: DataFrame) -> DataFrame:
    """Rejected envelopes with their raw value and reason (copies not yet removed)."""
    decoded = decode_messages(envelopes, keep=list(ID) + ["value"])
    return decoded.where(F.col("reason").isNotNull()).select(
        *ID, F.col("value").cast("string").alias("value"), "reason")


def reject_report(envelopes: DataFrame) -> DataFrame:
    """One row per rejected (topic, partition, offset); redelivered copies are identical."""
    return reject_rows(envelopes).dropDuplicates(ID)


def storage_mapping(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded camelCase fields as the activity table's snake_case bigint columns."""
    keep = list(ID) if keep is None else keep
    return dec.to_store_columns(accepted, keep=keep)


def accepted_store_rows(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted envelopes mapped to activity-table columns, with ``keep`` beside them."""
    keep = list(ID) if keep is None else keep
    return storage_mapping(drop_invalid(decode_messages(envelopes, keep=keep)), keep=keep)

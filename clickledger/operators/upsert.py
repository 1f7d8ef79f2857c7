"""Keyed resolution: one row per key, the latest delivered version winning.

The activity table is keyed by ``(product_id, time_stamp)``.  Parquet has no
in-place update, so writers append versions and readers resolve each key to its
newest version.  Resolution keeps the top row per key with a window whose
``row_number() = 1`` filter Spark turns into a partial group limit before the
shuffle, so a key repeated many times is cut down map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger import schemas


def resolve_latest(df: DataFrame, key: list[str], order: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (compared left to right)."""
    columns = list(df.columns) if columns is None else columns
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*columns))


def resolve_activities(rows: DataFrame) -> DataFrame:
    """Activity rows carrying ``offset`` and ``partition`` to one row per key.

    The highest offset wins, then the highest partition; the user need not match.
    """
    return resolve_latest(rows, schemas.ACTIVITY_KEY, ["offset", "partition"],
                          columns=schemas.STORE_COLUMNS)


def merge_into_store(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The stored table with every new row inserted or replacing the stored row.

    ``new_rows`` must already hold one row per key.  Keys without a new row keep
    their stored row.  Running the merge again with the same new rows gives the
    same table.
    """
    cols = schemas.STORE_COLUMNS
    tagged = (store.select(*cols, F.lit(0).alias("_src"))
              .unionByName(new_rows.select(*cols, F.lit(1).alias("_src"))))
    return resolve_latest(tagged, schemas.ACTIVITY_KEY, ["_src"], columns=cols)

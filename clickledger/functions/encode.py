"""Encoding an activity as one JSON object with the wire field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger import schemas

# Keep null fields as explicit JSON nulls; the default drops them.
_OPTIONS = {"ignoreNullFields": "false"}


def activity_json_from_store(prefix: str = "") -> Column:
    """JSON text of an activity-table row (snake_case columns, bigint integers)."""
    return F.to_json(
        F.struct(*[F.col(prefix + schemas.STORE_COLUMN[n]).alias(n) for n in schemas.WIRE_NAMES]),
        _OPTIONS,
    )


def activity_json(fields: dict[str, Column]) -> Column:
    """JSON text from one column expression per wire field."""
    return F.to_json(F.struct(*[fields[n].alias(n) for n in schemas.WIRE_NAMES]), _OPTIONS)

"""Strict decoding of a JSON activity into a typed record, with a reject reason.

A value is accepted only if it is one JSON object whose eight numeric fields are
JSON integers in range and whose ``referrer`` key is present.  Otherwise the
first reason that applies is returned:

1. ``empty``          the value is null or only spaces, tabs and line breaks;
2. ``not_object``     it is not one JSON object (non-JSON, truncated, array, scalar);
3. ``bad_type``       single quotes, or a numeric field quoted, fractional or too large;
4. ``missing_field``  a numeric field is absent or null, or ``referrer`` is absent.

Accepted records ignore unknown keys and text after the closing brace; a repeated
key takes its last value; a non-string referrer becomes its JSON text and a null
referrer stays null.  Values are not range-checked.

Everything here is a built-in expression, evaluated in the JVM inside whole-stage
code generation; the text is parsed by ``from_json`` once and by
``json_object_keys`` once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger import schemas

CORRUPT = "_corrupt_record"
REASONS = ["empty", "not_object", "bad_type", "missing_field"]

_PARSE_SCHEMA = T.StructType(
    list(schemas.ACTIVITY_WIRE.fields) + [T.StructField(CORRUPT, T.StringType())]
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}
_BLANK = r"^[ \t\r\n]*$"


def as_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text; strings pass through."""
    return value.cast("string")


def parse(text: Column) -> Column:
    """A struct of the parsed record, the object's keys and the reject reason."""
    parsed = F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)
    return F.struct(parsed.alias("p"), F.json_object_keys(text).alias("k"), text.alias("t"))


def _reason(p: Column, keys: Column, text: Column) -> Column:
    missing = F.lit(False)
    for name in schemas.NUMERIC_WIRE_NAMES:
        missing = missing | p[name].isNull()
    missing = missing | ~F.array_contains(keys, "referrer")
    return (
        F.when(text.isNull() | text.rlike(_BLANK), F.lit("empty"))
        .when(keys.isNull(), F.lit("not_object"))
        .when(p[CORRUPT].isNotNull(), F.lit("bad_type"))
        .when(missing, F.lit("missing_field"))
    )


def decode(df: DataFrame, text: Column, keep: list[str] | None = None) -> DataFrame:
    """Add ``reason`` and the nine wire fields (null unless accepted) to ``df``.

    ``keep`` lists the input columns carried beside them (all by default).
    The parse runs once per row: it is materialised through a generator, which
    stops the optimizer from copying the JSON parse into later filters.
    """
    keep = list(df.columns) if keep is None else keep
    staged = df.select(*keep, F.explode(F.array(parse(text))).alias("_d"))
    p, k, t = F.col("_d.p"), F.col("_d.k"), F.col("_d.t")
    judged = staged.select(*keep, _reason(p, k, t).alias("reason"), p.alias("_p"))
    ok = F.col("reason").isNull()
    fields = [F.when(ok, F.col("_p")[n]).alias(n) for n in schemas.WIRE_NAMES]
    return judged.select(*keep, "reason", *fields)


def to_store_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename decoded wire fields to the activity table's columns, integers as bigint."""
    keep = keep or []
    cols = [
        F.col(n).cast("string" if n == "referrer" else "bigint").alias(schemas.STORE_COLUMN[n])
        for n in schemas.WIRE_NAMES
    ]
    return df.select(*keep, *cols)

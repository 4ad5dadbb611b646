"""Encode tables as JSON messages and decode landed messages against a declared schema.

Decoding parses with ``from_json`` and a corrupt-record column, so malformed
payloads are caught per row instead of failing the job, and keys are matched
exactly (case matters).  Two rules are offered:

- lenient: the payload must parse as a JSON object; missing keys read NULL,
  extra keys are ignored;
- strict: additionally every declared field must be present, non-NULL and of
  its declared type.

Rows failing the rule are returned separately with a reason, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "__corrupt"


def _parse(payload: Column, schema: T.StructType) -> Column:
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    return F.from_json(payload, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})


def _is_object(payload: Column) -> Column:
    """One JSON object and nothing after it: as an array, the payload has exactly one element."""
    whole = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.coalesce(F.regexp_replace(payload, r"^\s+", "").startswith("{") & whole, F.lit(False))


def decode(df: DataFrame, schema: T.StructType, strict: bool = False, payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Split messages into (decoded, quarantined).

    ``decoded`` keeps the input columns except the payload, plus one column per
    declared field.  ``quarantined`` keeps the input columns plus ``reason``.
    """
    parsed = df.withColumn("__msg", _parse(F.col(payload), schema))
    fields = [f.name for f in schema.fields]
    is_object = _is_object(F.col(payload))  # a clean typed parse alone would accept text after the object
    if strict:
        missing = [F.when(F.col(f"__msg.{f}").isNull(), F.lit(f)) for f in fields]
        reason = (
            F.when(~is_object, F.lit("not a JSON object"))
            .when(F.col(f"__msg.{CORRUPT}").isNotNull(), F.lit("field of the wrong type"))
            .otherwise(F.concat_ws(", ", *missing))
        )
        reason = F.when(reason != "", F.concat(F.lit("invalid: "), reason))
    else:
        reason = F.when(~is_object, F.lit("not a JSON object"))
    marked = parsed.withColumn("__reason", reason)
    keep = [c for c in df.columns if c != payload]
    decoded = marked.where(F.col("__reason").isNull()).select(*keep, *[F.col(f"__msg.{f}").alias(f) for f in fields])
    quarantined = marked.where(F.col("__reason").isNotNull()).select(*df.columns, F.col("__reason").alias("reason"))
    return decoded, quarantined


def encode(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One JSON object per row in a ``value`` column; NULL fields are written as JSON null."""
    body = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))

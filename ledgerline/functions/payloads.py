"""Parsing raw API payloads held as JSON text.

Raw logs keep each API record as text in ``object_value``.  About one payload in
seven was landed in Python-literal style (single quotes), a few are truncated,
hold Python's ``None`` or lack keys, and numbers sometimes arrive as strings.

Each payload is parsed **once** with ``from_json`` into a struct whose fields are
``VARIANT``: the JSON reader accepts single-quoted strings, rejects ``None`` and
truncated text (the corrupt-record column flags those), keeps every number's exact
decimal digits, and records each value's JSON type.  Typing then happens on the
variants with built-in casts, once for each field, so the whole parse stays in the JVM.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Required keys of an API courier record, and of an API delivery record in the
# order the API sends them; address is carried but never required.
COURIER_KEYS = ("_id", "name")
DELIVERY_KEYS = ("order_id", "order_ts", "delivery_id", "courier_id", "address",
                 "delivery_ts", "rate", "sum", "tip_sum")
DELIVERY_REQUIRED = ("order_id", "order_ts", "delivery_id", "courier_id",
                     "delivery_ts", "rate", "sum", "tip_sum")

# Validity end of a current dimension row.
OPEN_END = _dt.datetime(2099, 12, 31, 0, 0, 0)

MONEY = T.DecimalType(19, 5)

LOCAL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?\z"

STATUS_OK = "ok"
STATUS_CORRUPT = "corrupt"
STATUS_MISSING = "missing"
STATUS_INVALID = "invalid"


def payload_structs(text: Column, keys: tuple[str, ...]) -> Column:
    """Parse JSON text into a one-element array of a struct of ``VARIANT`` fields.

    The text is read as the first of two elements of a JSON array, so that any text before
    or after the object makes it unreadable; the element is then NULL.  Exploding the array keeps
    the optimizer from repeating the parse in filters on its fields.
    """
    schema = T.ArrayType(T.StructType([T.StructField(k, T.VariantType()) for k in keys]))
    return _only_object(text, schema, {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"})


def _only_object(text: Column, schema: T.ArrayType, options: dict[str, str]) -> Column:
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), schema, options | {"mode": "PERMISSIVE"})
    return F.transform(F.array(listed), lambda a: F.when(F.size(a) == 2, F.get(a, F.lit(0))))


def is_readable(parsed: Column) -> Column:
    """True when the text parsed as a JSON object."""
    return parsed.isNotNull()


def is_present(v: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL (numbers are not ids or names)."""
    return F.when(variant_type(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def as_timestamp(v: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` text read as a local time without zone."""
    return F.when(variant_type(v) == F.lit("STRING"),
                  _local_time(F.try_variant_get(v, "$", "string")))


def _local_time(text: Column) -> Column:
    return F.regexp_extract(text, LOCAL_TIME, 0).try_cast(T.TimestampNTZType())


def as_rating(v: Column) -> Column:
    """A number or numeric string, rounded half to even to an integer (4.5 -> 4).

    It keeps its decimals until then, so that it is rounded only once.
    """
    num = F.when(variant_type(v) != F.lit("BOOLEAN"),
                 F.try_variant_get(v, "$", "decimal(38,27)"))
    return F.bround(num, 0).try_cast(T.IntegerType())


def as_money(v: Column) -> Column:
    """A number or numeric string as exact ``DECIMAL(19,5)``."""
    return F.when(variant_type(v) != F.lit("BOOLEAN"),
                  F.try_variant_get(v, "$", "decimal(19,5)"))


def typed_once(log: DataFrame, keys: tuple[str, ...], required: tuple[str, ...], fields) -> DataFrame:
    """``id, update_ts, object_value`` and ``t``, a struct of the payload's typed fields.

    ``fields`` maps the parsed payload to its typed columns; ``t.readable`` and ``t.present`` tell
    whether it is a JSON object and has all ``required`` keys.  Exploding an array of the one struct
    makes Spark type each field once, however often later columns and filters use it.
    """
    p = F.col("p")
    present = reduce(and_, [is_present(p[k]) for k in required])
    typed = F.struct(is_readable(p).alias("readable"), present.alias("present"),
                     *[c.alias(k) for k, c in fields(p).items()])
    return (log.select("id", "update_ts", "object_value",
                       F.explode(payload_structs(F.col("object_value"), keys)).alias("p"))
            .select("id", "update_ts", "object_value", F.explode(F.array(typed)).alias("t")))


def _status(required: tuple[str, ...], rule: Column | None = None) -> Column:
    """Why a row of ``typed_once`` can't be loaded, or ``ok``."""
    typed = reduce(and_, [F.col(f"t.{k}").isNotNull() for k in required])
    if rule is not None:
        typed = typed & F.coalesce(rule, F.lit(False))
    return (F.when(~F.col("t.readable"), F.lit(STATUS_CORRUPT))
            .when(~F.col("t.present"), F.lit(STATUS_MISSING))
            .when(~typed, F.lit(STATUS_INVALID))
            .otherwise(F.lit(STATUS_OK)))


def parse_couriers(log: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type every raw courier row.

    Output: ``id, courier_id, courier_name, active_from, active_to, valid, status,
    update_ts`` (and ``object_value`` when asked).  Extra keys are ignored; names
    keep case, spaces and Unicode.
    """
    parsed = typed_once(log, COURIER_KEYS, COURIER_KEYS, lambda p: {k: as_string(p[k]) for k in COURIER_KEYS})
    status = _status(COURIER_KEYS)
    return parsed.select(
        "id",
        F.col("t._id").alias("courier_id"),
        F.col("t.name").alias("courier_name"),
        F.col("update_ts").alias("active_from"),
        F.lit(OPEN_END).cast(T.TimestampNTZType()).alias("active_to"),
        (status == F.lit(STATUS_OK)).alias("valid"),
        status.alias("status"),
        "update_ts",
        *(["object_value"] if keep_text else []),
    )


def typed_delivery_columns(p: Column, address: bool = True) -> dict[str, Column]:
    """The API delivery fields typed by name; NULL where absent or unconvertible."""
    typed = {
        "order_id": as_string(p["order_id"]),
        "order_ts": as_timestamp(p["order_ts"]),
        "delivery_id": as_string(p["delivery_id"]),
        "courier_id": as_string(p["courier_id"]),
        "delivery_ts": as_timestamp(p["delivery_ts"]),
        "rate": as_rating(p["rate"]),
        "sum": as_money(p["sum"]),
        "tip_sum": as_money(p["tip_sum"]),
    }
    if address:
        typed["address"] = as_string(p["address"])
    return typed


FACT_FIELDS = ("delivery_id", "courier_id", "order_id", "order_ts", "delivery_ts",
               "rate", "sum", "tip_sum")


def parse_deliveries(log: DataFrame, keep_address: bool = False,
                     keep_text: bool = False) -> DataFrame:
    """Type every raw delivery row.

    Output: ``id``, the eight fact fields, ``valid``, ``status``, ``readable``,
    ``update_ts`` (and ``address`` when asked).  ``valid`` needs all eight fields
    non-null and ``rate > 0``; a rating above 5 is accepted.
    """
    keys = DELIVERY_KEYS if keep_address else DELIVERY_REQUIRED
    parsed = typed_once(log, keys, DELIVERY_REQUIRED, lambda p: typed_delivery_columns(p, keep_address))
    status = _status(DELIVERY_REQUIRED, F.col("t.rate") > F.lit(0))
    return parsed.select(
        "id",
        *[F.col(f"t.{k}").alias(k) for k in FACT_FIELDS],
        *([F.col("t.address").alias("address")] if keep_address else []),
        (status == F.lit(STATUS_OK)).alias("valid"),
        status.alias("status"),
        F.col("t.readable").alias("readable"),
        "update_ts",
        *(["object_value"] if keep_text else []),
    )


def readable_courier_keys(log: DataFrame) -> DataFrame:
    """``id, courier_id`` of readable delivery rows; parses only the courier key."""
    p = payload_structs(F.col("object_value"), ("courier_id",))
    parsed = log.select("id", F.explode(p).alias("p"))
    return parsed.select("id", F.when(is_readable(F.col("p")),
                                      as_string(F.col("p")["courier_id"])).alias("courier_id"),
                         is_readable(F.col("p")).alias("readable"))


def strict_json_object(text: Column) -> Column:
    """True when the text is a JSON object under strict JSON (double quotes only)."""
    schema = T.ArrayType(T.StructType([T.StructField("_id", T.VariantType())]))
    parsed = _only_object(text, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.get(parsed, F.lit(0)).isNotNull()


def normalize_quotes(text: Column) -> Column:
    """The legacy fix: every ``'`` becomes ``"``, nothing else changes."""
    return F.translate(text, "'", '"')

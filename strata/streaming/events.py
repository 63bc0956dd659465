"""Update messages: decode into the Bronze event log, set aside what cannot be
decoded, and turn indicator rows into messages.

The same functions serve batch and streaming DataFrames.  Decoding is all
built-in expressions: the body is validated as UTF-8, parsed once into a
VARIANT (strict JSON: double quotes only, no trailing garbage), and each typed
key is read from the variant as text and converted leniently, so a value such
as "71,5" is detected as unconvertible instead of failing the batch.

Message layout (as the broker delivers it): ``message_id`` string,
``publish_time`` timestamp, ``data`` binary, ``attributes``
struct<event_type, sg_uf, fonte>.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.functions.expressions import PLAIN_DECIMAL, WHOLE_NUMBER

# Source label used when a message carries no "fonte" key at all.
DEFAULT_SOURCE = "simulador_streaming"
# Event types sent by the indicator publisher.
EVENT_INDICATOR = "atualizacao_indicador"
EVENT_TARGET = "atualizacao_meta"
# ISO-8601 date-time with an explicit UTC offset or Z.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
# Rendering of event times in published messages (UTC, microseconds, offset).
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Quarantine reasons, in the order they are tested.
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"

MESSAGE_SCHEMA = StructType([
    StructField("message_id", StringType(), True),
    StructField("publish_time", TimestampType(), True),
    StructField("data", BinaryType(), True),
    StructField("attributes", StructType([
        StructField("event_type", StringType(), True),
        StructField("sg_uf", StringType(), True),
        StructField("fonte", StringType(), True),
    ]), True),
])

EVENT_SCHEMA = StructType([
    StructField("event_id", StringType(), True),
    StructField("event_type", StringType(), True),
    StructField("event_ts", TimestampType(), True),
    StructField("ingest_ts", TimestampType(), True),
    StructField("co_municipio", LongType(), True),
    StructField("sg_uf", StringType(), True),
    StructField("no_municipio", StringType(), True),
    StructField("pc_alfabetizado", DoubleType(), True),
    StructField("meta_2025", DoubleType(), True),
    StructField("gap_meta_2025", DoubleType(), True),
    StructField("fonte", StringType(), True),
    StructField("payload_json", StringType(), True),
    StructField("message_id", StringType(), True),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
# event_id is required: decoding falls back to the broker's message id, which
# is never missing; Parquet stores every column as nullable, so the audit's
# NULL check on event_id is what enforces it on stored data.

QUARANTINE_SCHEMA = StructType([*MESSAGE_SCHEMA.fields[:3], StructField("reason", StringType(), True)])
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.names

# Typed keys: name -> (conversion kind).  Everything else is kept as given.
TYPED_KEYS = {
    "co_municipio": "long",
    "pc_alfabetizado": "double",
    "meta_2025": "double",
    "gap_meta_2025": "double",
    "event_ts": "timestamp",
}


def _text(v: Column, key: str) -> Column:
    """The key's value as text (JSON scalars rendered, strings unquoted);
    NULL when the key is absent or JSON null."""
    return F.try_variant_get(v, f"$.{key}", "string")


def _convert(text: Column, kind: str) -> Column:
    t = F.trim(text)
    if kind == "long":
        return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))
    if kind == "double":
        return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    return F.when(t.rlike(ISO_WITH_OFFSET), t.try_cast("timestamp"))


def decode(messages: DataFrame, now: Column | None = None, decimal_commas: bool = False) -> DataFrame:
    """Every delivery with its decoded event columns and ``reason``: NULL when
    accepted, else why it is rejected.  Other message columns pass through.
    With ``decimal_commas``, each comma in a decimal number is read as a point.

    One ``select`` whose later columns refer to earlier ones by alias: Spark
    plans those as stacked projections, so the body is parsed once and each
    typed key is extracted and converted once per row (written inline, the
    conditional branches would re-evaluate them), while the whole decoding is
    analysed in a single step, which matters for small micro-batches.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("data").cast("string")
    # The parser ignores what follows a value.  Within a list that a random text ends, nothing can follow.
    end = uuid4().hex
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("_body"), F.lit(f',"{end}"]')))
    alone = F.try_variant_get(F.col("_listed"), "$[1]", "string") == end
    bad = F.lit(False)
    for k in TYPED_KEYS:
        bad = bad | (F.col(f"_t_{k}").isNotNull() & F.col(f"_c_{k}").isNull())
    reason = (
        F.when(F.col("_body").isNull(), F.lit(INVALID_UTF8))
        .when(F.col("_v").isNull(), F.lit(INVALID_JSON))
        .when(~F.col("_body").rlike(r"^\s*\{"), F.lit(NOT_OBJECT))
        .when(bad, F.lit(BAD_VALUE))
    )
    fonte = (
        F.when(F.col("_fonte").isNull(), F.lit(DEFAULT_SOURCE))
        .when(F.is_variant_null(F.col("_fonte")), F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(F.col("_fonte"), "$", "string"))
    )
    payload_id = F.col("_event_id")
    return messages.select(
        *messages.columns,
        F.when(F.is_valid_utf8(body), body).alias("_body"),
        listed.alias("_listed"),
        F.when(alone, F.variant_get(F.col("_listed"), "$[0]", "variant")).alias("_v"),
        *[_text(F.col("_v"), k).alias(f"_t_{k}") for k in TYPED_KEYS],
        _text(F.col("_v"), "event_id").alias("_event_id"),
        F.variant_get(F.col("_v"), "$.fonte", "variant").alias("_fonte"),
        *[
            _convert(F.translate(f"_t_{k}", ",", ".") if decimal_commas and kind == "double" else F.col(f"_t_{k}"), kind).alias(f"_c_{k}")
            for k, kind in TYPED_KEYS.items()
        ],
        reason.alias("reason"),
        F.when(payload_id.isNotNull() & (payload_id != F.lit("")), payload_id).otherwise(F.col("message_id")).alias("event_id"),
        _text(F.col("_v"), "event_type").alias("event_type"),
        F.col("_c_event_ts").alias("event_ts"),
        (now if now is not None else F.current_timestamp()).alias("ingest_ts"),
        F.col("_c_co_municipio").alias("co_municipio"),
        _text(F.col("_v"), "sg_uf").alias("sg_uf"),
        _text(F.col("_v"), "no_municipio").alias("no_municipio"),
        F.col("_c_pc_alfabetizado").alias("pc_alfabetizado"),
        F.col("_c_meta_2025").alias("meta_2025"),
        F.col("_c_gap_meta_2025").alias("gap_meta_2025"),
        fonte.alias("fonte"),
        F.col("_body").alias("payload_json"),
    )


def _by_verdict(decoded: DataFrame, columns: list[str], accepted_rows: bool) -> DataFrame:
    """The given columns of rows whose ``reason`` is NULL (accepted) or not.

    A plain filter on ``reason`` would be pushed below the decoding with the
    whole decoding expression substituted into it, parsing each body again for
    every reference.  Selecting through a one-element array filtered by the
    verdict keeps the test above the decoding, which then runs once per row.
    """
    keep = (lambda _: F.col("reason").isNull()) if accepted_rows else (lambda _: F.col("reason").isNotNull())
    return decoded.select(F.inline(F.filter(F.array(F.struct(*columns)), keep)))


def accepted(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted deliveries as event-log rows (plus any ``keep`` columns)."""
    return _by_verdict(decoded, [*EVENT_COLUMNS, *keep], True)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected deliveries with the message as received and the reason."""
    return _by_verdict(decoded, QUARANTINE_COLUMNS, False)


def decode_events(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Accepted deliveries as the 13-column event log."""
    return accepted(decode(messages, now))


def split_invalid(messages: DataFrame, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(events, rejects): every delivery lands in exactly one of the two."""
    d = decode(messages, now)
    return accepted(d), rejected(d)


def to_events(
    rows: DataFrame,
    order_col: str,
    result_cols: dict[str, str] | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Indicator rows -> update events of alternating type.

    Rows are numbered by ``order_col`` (0, 1, ...): even numbers become
    indicator updates carrying the assessment result, odd numbers target
    updates carrying the target-sheet result; both carry target and gap.
    """
    result_cols = result_cols or {EVENT_INDICATOR: "pc_alfabetizado_aeeb_2025", EVENT_TARGET: "pc_alfabetizado_metas_2025"}
    numbered = rows.withColumn("_i", F.row_number().over(Window.orderBy(order_col)) - 1)
    etype = F.when(F.col("_i") % 2 == 0, F.lit(EVENT_INDICATOR)).otherwise(F.lit(EVENT_TARGET))
    pc = F.when(F.col("_i") % 2 == 0, F.col(result_cols[EVENT_INDICATOR])).otherwise(F.col(result_cols[EVENT_TARGET]))
    ts = now if now is not None else F.current_timestamp()
    return numbered.select(
        F.expr("uuid()").alias("event_id"),
        etype.alias("event_type"),
        ts.alias("event_ts"),
        "co_municipio", "sg_uf", "no_municipio",
        F.lit(DEFAULT_SOURCE).alias("fonte"),
        pc.cast("double").alias("pc_alfabetizado"),
        F.col("meta_2025").cast("double").alias("meta_2025"),
        F.col("gap_meta_2025").cast("double").alias("gap_meta_2025"),
    )


def encode(events: DataFrame) -> DataFrame:
    """Events -> broker messages: JSON body (NULLs and non-ASCII kept, times as
    ISO-8601 UTC with microseconds) and routing attributes (type, state or
    empty text, source)."""
    body = F.to_json(
        F.struct(
            "event_id", "event_type",
            F.date_format("event_ts", ISO_MICROS_FORMAT).alias("event_ts"),
            "co_municipio", "sg_uf", "no_municipio", "fonte",
            "pc_alfabetizado", "meta_2025", "gap_meta_2025",
        ),
        {"ignoreNullFields": "false"},
    )
    return events.select(
        "event_id", "event_type",
        body.alias("data"),
        F.col("event_type").alias("attr_event_type"),
        F.coalesce(F.col("sg_uf"), F.lit("")).alias("attr_sg_uf"),
        F.col("fonte").alias("attr_fonte"),
    )


def as_messages(encoded: DataFrame, now: Column | None = None) -> DataFrame:
    """Encoded events in the broker's message layout (message id = event id)."""
    return encoded.select(
        F.col("event_id").alias("message_id"),
        (now if now is not None else F.current_timestamp()).alias("publish_time"),
        F.encode(F.col("data"), "UTF-8").alias("data"),
        F.struct(
            F.col("attr_event_type").alias("event_type"),
            F.col("attr_sg_uf").alias("sg_uf"),
            F.col("attr_fonte").alias("fonte"),
        ).alias("attributes"),
    )

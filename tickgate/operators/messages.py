"""Stream messages: decode, identify landed copies, drop unkeyed, encode.

Decoding applies the fixed bar schema with ``from_json``; nothing is
inferred. Each field is decoded on its own, so one mistyped price nulls only
that price. Undecodable values give NULL in all seven fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.schemas import BAR_DDL, BAR_FIELDS, POSITION_COLUMNS, PRICES

TEXTS = ("id", "symbol", "date")
_INF = float("inf")


def _json_type(text: Column, name: str) -> Column:
    """Type name of a field as the message has it."""
    return F.schema_of_variant(F.from_json(text, f"`{name}` variant")[name])


def _one_object(text: Column) -> Column:
    """Whether a parsed text ends with its JSON object.

    ``from_json`` ignores what follows the object. An object without braces
    inside is told by its shape. Any other text must parse both as the first
    of two elements of an array and as the first of two fields of an object:
    whatever might follow the object breaks one of them.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>")
    fields = F.from_json(F.concat(F.lit('{"first":'), text, F.lit(',"last":0}')), "last int")
    alone = F.coalesce((F.size(elements) == 2) & (fields["last"] == 0), F.lit(False))
    return text.rlike(r"^\s*\{[^{}]*\}\s*$") | alone


def _text(value: Column, text: Column, name: str) -> Column:
    """A decoded text field: JSON text as it is, a JSON number as text of its value, any other type as NULL.

    ``from_json`` turns other types into text as well, and quotes infinite
    numbers. The extra parse runs only where the field may not be JSON text.
    """
    kind = _json_type(text, name)
    return (
        F.when(~text.rlike(rf'"{name}"\s*:\s*[^"\sn]'), value)
        .when(kind == "STRING", value)
        .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.btrim(value, F.lit('"')))
    )


def _price(p: Column, text: Column, name: str) -> Column:
    """A decoded price that came from a JSON number.

    ``from_json`` turns the quoted texts "NaN" and "Infinity" into floats; a
    quoted price must be NULL, so a non-finite result is kept only when the
    raw field is not JSON text. The extra parse runs on non-finite rows only.
    """
    quoted = _json_type(text, name) == F.lit("STRING")
    return F.when(F.isnan(p) | (F.abs(p) == F.lit(_INF)), F.when(~quoted, p)).otherwise(p)


@cache
def _staged_fields() -> list[Column]:
    """The seven fields of a message parsed into ``_bar``, built once, as a stream decodes in every micro-batch."""
    return _fields(F.col("_bar"), F.col("_text"))


def _fields(bar: Column, text: Column) -> list[Column]:
    """The seven fields of a parsed message."""
    return [_text(bar[name], text, name).alias(name) for name in TEXTS] + [
        _price(bar[name], text, name).cast("float").alias(name) for name in PRICES
    ]


def decode_bar(value: Column) -> list[Column]:
    """The seven bar fields decoded from one message value (text or bytes), as column expressions.

    For whole tables use :func:`decode_messages`, which parses each value once.
    """
    text = value.cast("string")
    return _fields(F.when(_one_object(text), F.from_json(text, BAR_DDL)), text)


def decode_messages(messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """One decoded bar per input row, with the ``keep`` columns carried along.

    The value is parsed once into a struct and the fields are taken from it;
    taking each field from its own ``from_json`` call would parse every value
    once per field.
    """
    text = F.col("value").cast("string")
    bar = F.when(_one_object(text), F.from_json(text, BAR_DDL))
    staged = messages.select(*keep, text.alias("_text"), bar.alias("_bar"))
    return staged.select(*keep, *_staged_fields())


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per stream record: rows landed twice are whole copies and count once.

    Copies are equal in every column, so a plain ``distinct`` (a hash
    aggregate with a partial step before the shuffle) removes them. Run after
    decoding, so the shuffle carries the narrow decoded row rather than the
    raw message text.
    """
    return df.distinct()


def drop_unkeyed(df: DataFrame) -> DataFrame:
    """Kept bars: records whose decoded symbol is not NULL (an empty symbol is kept)."""
    return df.where(F.col("symbol").isNotNull())


def dead_letters(messages: DataFrame) -> DataFrame:
    """Records that are dropped for want of a symbol, with their raw value and the reason.

    The reason is ``no_value``, ``not_json`` (not one JSON object) or ``no_symbol``.
    """
    kept = POSITION_COLUMNS + ("arrived_at", "value")
    dropped = decode_messages(messages, kept).where(F.col("symbol").isNull()).select(*kept).distinct()
    text = F.col("value").cast("string")
    broken = F.from_json(text, "symbol string, _corrupt_record string")["_corrupt_record"].isNotNull()
    is_object = text.rlike(r"^\s*\{") & _one_object(text) & ~broken
    reason = F.when(text.isNull(), "no_value").when(~is_object, "not_json").otherwise("no_symbol")
    return dropped.withColumn("reason", reason)


def decoded_records(messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Decode landed messages and collapse landed copies to one row per record."""
    return distinct_records(decode_messages(messages, keep))


def kept_bars(messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    return drop_unkeyed(decoded_records(messages, keep))


_QUOTED_SPECIAL = r'"(open|high|low|close)":"(NaN|Infinity|-Infinity)"'


def encode_value(cols: Sequence[str] = BAR_FIELDS) -> Column:
    """JSON text of a bar: every key present (NULL as JSON null), prices as JSON numbers.

    ``to_json`` writes non-finite floats as quoted text; they are turned back
    into the bare tokens NaN / Infinity, which the decoder reads as numbers.
    Inside a JSON string every quote is escaped, so the pattern can only match
    a price field itself.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _QUOTED_SPECIAL, '"$1":$2')


def encode_bars(bars: DataFrame) -> DataFrame:
    """Bars with their message text in ``value``, one message per row, repeats included."""
    return bars.select(*BAR_FIELDS, encode_value().alias("value"))

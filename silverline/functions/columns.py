"""Scalar column functions: text parsing, dates, rounding and JSON codecs.

All of them compose built-in expressions. Parsing uses the ``try_`` family so
that bad input becomes NULL instead of failing the job under ANSI mode.
Calendar fields are derived from text, never through the session time zone,
so a job gives the same answer whatever zone the session runs in.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType, VariantType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_suffix(c: ColumnOrName, n: int) -> Column:
    """Drop the last ``n`` characters; shorter text becomes ''."""
    c = _col(c)
    return F.left(c, F.greatest(F.length(c) - F.lit(n), F.lit(0)))


def joined_text(columns: Collection[ColumnOrName]) -> Column:
    """Text columns as one text, which two rows share only if they are equal in every column.

    Each value follows its length in bytes, and NULL is a dash.
    """
    parts = [F.concat(F.octet_length(_col(c)).cast("string"), F.lit(":"), _col(c)) for c in columns]
    return F.concat(*[F.coalesce(p, F.lit("-")) for p in parts])


def to_number_or_null(c: ColumnOrName) -> Column:
    """Parse a signed whole number from text to double; any other text gives NULL."""
    return F.when(_col(c).rlike("^[+-]?[0-9]+$"), _col(c).try_cast("double"))


def rescale(c: ColumnOrName, factor: float) -> Column:
    """Divide by ``factor``, e.g. tenths of a degree to degrees."""
    return _col(c) / F.lit(factor)


def parse_utc_timestamp(c: ColumnOrName, fmt: str) -> Column:
    """Parse zone-less text as a UTC instant, independent of the session zone.

    The text must match ``fmt`` completely; anything else gives NULL.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(fmt + "XXX"))


def text_date(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` text to a DATE; impossible or malformed dates give NULL."""
    c = _col(c)
    ok = parse_utc_timestamp(F.concat(c, F.lit("T00:00:00")), "yyyy-MM-dd'T'HH:mm:ss").isNotNull()
    return F.when(ok, c.cast("date"))


def date_and_hour(c: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss") -> tuple[Column, Column]:
    """Calendar date and hour (0-23) of timestamp text; both NULL when it does not parse.

    The text is validated against the full pattern, which must start with
    ``yyyy-MM-dd`` and contain ``HH``; the fields are then read from the text,
    so no time-zone conversion is involved.
    """
    c = _col(c)
    ok = parse_utc_timestamp(c, fmt).isNotNull()
    hour_pos = fmt.index("HH") + 1
    date = F.when(ok, F.substr(c, F.lit(1), F.lit(10)).cast("date"))
    hour = F.when(ok, F.substr(c, F.lit(hour_pos), F.lit(2)).cast("int"))
    return date, hour


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def weekday_name(date: ColumnOrName) -> Column:
    """Full English day name of a DATE, e.g. Monday."""
    return F.date_format(_col(date), "EEEE")


# English weekday names, Monday first, as numbered by ``day_order``.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_of_order(order: ColumnOrName) -> Column:
    """English weekday name of a ``day_order`` number (1 = Monday ... 7 = Sunday)."""
    return F.try_element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), _col(order).cast("int"))


def day_order(date: ColumnOrName) -> Column:
    """Weekday number of a DATE, 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(date)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Array of every DATE from start to end inclusive; empty when start is after end."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def is_non_empty(c: ColumnOrName) -> Column:
    """True when an array has elements; NULL and empty arrays are false."""
    return F.coalesce(F.size(_col(c)) > 0, F.lit(False))


def field_path(c: ColumnOrName, path: str) -> Column:
    """Nested field by dotted path, e.g. ``camera.name``."""
    col = _col(c)
    for part in path.split("."):
        col = col.getField(part)
    return col


def field_or_default(c: ColumnOrName, path: str, default) -> Column:
    """Nested field lookup by dotted path, with a default for missing or NULL."""
    return F.coalesce(field_path(c, path), F.lit(default))


# Standard JSON only: double quotes, and no NaN or infinities.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _enclosed(c: ColumnOrName, fields: list[StructField]) -> tuple[Column, Column]:
    """Parse text as the first element of an array, before a last one that holds the text's checksum.

    Parsers stop after the first complete value and ignore what follows. Here the
    array only has the object and its checksum if the text is exactly one value.
    """
    text = _col(c).cast("string")
    check = F.crc32(text)
    array = F.concat(F.lit("["), text, F.lit(',{"~end~":'), check.cast("string"), F.lit("}]"))
    schema = ArrayType(StructType([*fields, StructField("~end~", LongType())]))
    return F.from_json(array, schema, JSON_OPTIONS), check


def _one_object(parsed: Column, check: Column) -> Column:
    return (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["~end~"] == check) & F.get(parsed, F.lit(0)).isNotNull()


def is_json_object(c: ColumnOrName) -> Column:
    """True when UTF-8 bytes or text are exactly one JSON object; NULL gives False."""
    parsed, check = _enclosed(c, [])
    ok = F.transform(F.array(parsed), lambda p: _one_object(p, check))
    return F.coalesce(F.get(ok, F.lit(0)), F.lit(False))


def _as_sent(t: DataType, texts: Collection[str], name: str = "") -> DataType:
    """The type to parse with: text fields keep the kind of their JSON value."""
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _as_sent(f.dataType, texts, f.name)) for f in t.fields])
    if isinstance(t, ArrayType):
        return ArrayType(_as_sent(t.elementType, texts, name))
    return VariantType() if isinstance(t, StringType) and name not in texts else t


def _strings_only(value: Column, t: DataType, texts: Collection[str], name: str = "") -> Column:
    """Take text fields from JSON strings; other kinds of value become NULL."""
    if isinstance(t, StructType):
        fields = [_strings_only(value[f.name], f.dataType, texts, f.name).alias(f.name) for f in t.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(t, ArrayType):
        return F.transform(value, lambda x: _strings_only(x, t.elementType, texts, name))
    if isinstance(t, StringType) and name not in texts:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return value


def json_decode(c: ColumnOrName, schema: StructType | str, numbers_as_text: Collection[str] = ()) -> Column:
    """Decode UTF-8 JSON bytes or text holding one object into a struct.

    Fields that are missing, null or of the wrong type become NULL; only the
    text fields named in ``numbers_as_text`` also take numbers. Text that is not
    exactly one JSON object gives NULL in every field.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed, check = _enclosed(c, _as_sent(target, numbers_as_text).fields)
    # The lambda's argument is parsed once, however many fields are taken from it.
    taken = F.transform(F.array(parsed), lambda p: F.when(
        _one_object(p, check), _strings_only(F.get(p, F.lit(0)), target, numbers_as_text)))
    return F.get(taken, F.lit(0))


def json_encode(columns: list[ColumnOrName] | Column, as_binary: bool = False) -> Column:
    """Encode a row (or a struct column) as JSON text, writing NULL fields as null."""
    s = columns if isinstance(columns, Column) else F.struct(*[_col(x) for x in columns])
    text = F.to_json(s, {"ignoreNullFields": "false"})
    return F.encode(text, "UTF-8") if as_binary else text


def round_ratio_half_up(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """Exact ``num / den`` of integers rounded half away from zero, as a double.

    Integer arithmetic avoids the double rounding that a decimal or floating
    quotient would add. A zero or NULL denominator gives NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = 10 ** places
    top = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    bottom = F.lit(2) * F.abs(d)
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))

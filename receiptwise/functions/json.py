"""Column expressions for raw newline-delimited JSON.

A landing line is *valid* when it is exactly one JSON value with optional
outer white space. Spark's ``from_json`` ignores text after the first
value, so validity is decided by parsing the line between two sentinels,
``[line,0]`` and ``[0,line]``: both arrays have exactly two elements only when
the line holds one complete value and nothing else (a trailing ``]`` or ``,``
in the line would change one of the two sizes). The value itself is taken from
the second parse, so each line is parsed twice and never more. Blank lines,
bare ``NaN`` / ``Infinity``, single quotes, comments and unescaped control
characters all fail Spark's strict parser. Repeated object keys keep the last
value (``spark.sql.variant.allowDuplicateKeys``, set by
:func:`receiptwise.session.configure`).

JSON kinds are read from ``schema_of_variant`` and container casts, never from
``try_variant_get`` alone, because Variant coerces between types
(``"12"`` reads as a number, ``true`` as 1.0).
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptwise.functions import walk

# The readers there run in Python workers; ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(walk)

# Date fields that carry {"$date": epoch milliseconds}.
DATE_FIELDS = (
    "lastLogin",
    "createDate",
    "dateScanned",
    "finishedDate",
    "modifyDate",
    "pointsAwardedDate",
    "purchaseDate",
)

# Date fields each entity must carry.
REQUIRED_DATES = {
    "receipts": ("createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate", "purchaseDate"),
    "users": ("lastLogin",),
}

# Words that mark a top-level key as a measure (matched in the lower-cased key).
MEASURE_WORDS = ("count", "amount", "price", "quantity")

# A string that reads as a decimal number: optional sign, digits with an
# optional point, optional exponent, or inf / infinity / nan; spaces around.
NUMERIC_STRING = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$"

# An integral number written as text: optional sign, digits, optional point with zeros.
INTEGRAL_STRING = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Text a line must contain to hold any negative value: a minus sign directly
# before a digit, a point or the i of inf (JSON numbers and numeric strings
# alike), unless the line writes characters as \u escapes.
NEGATIVE_HINT = r"-[0-9.iI]"


def entity_of(file_path: Column) -> Column:
    """File name after the last '/', minus its last extension."""
    name = F.regexp_extract(file_path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


# Spark's parser calls itself for every level, so a line nested without limit would end the JVM.
MAX_DEPTH = 1000
# How many levels of a line beyond that limit are kept.
KEPT_DEPTH = 500

# Standard JSON only, with no limit on string length.
PARSER_OPTIONS = {
    "maxStringLen": "2147483647",
    "maxNestingDepth": str(MAX_DEPTH),
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def _parse(text: Column) -> Column:
    return F.from_json(text, "variant", PARSER_OPTIONS)


def _as_array(v: Column) -> Column:
    return v.try_cast("array<variant>")


def _as_object(v: Column) -> Column:
    return v.try_cast("map<string,variant>")


def strict_json(line: Column) -> tuple[Column, Column]:
    """(is_valid, value) for a line: valid only when it is exactly one JSON value."""
    head = _as_array(_parse(F.concat(F.lit("["), line, F.lit(",0]"))))
    tail = _as_array(_parse(F.concat(F.lit("[0,"), line, F.lit("]"))))
    valid = F.coalesce((F.array_size(head) == 2) & (F.array_size(tail) == 2), F.lit(False))
    value = F.when(valid, F.element_at(tail, 2))
    return valid, value


def may_hold_negative(line: Column) -> Column:
    """False only for lines that cannot hold a negative number or numeric string."""
    return line.rlike(NEGATIVE_HINT) | line.contains("\\u")


def kind_of(v: Column) -> Column:
    """JSON kind of a value as written: null, string, number, boolean, list or object."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("ARRAY"), "list")
        .when(s.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def number_value(v: Column) -> Column:
    """The double of a JSON number (NULL for any other kind)."""
    s = F.schema_of_variant(v)
    is_number = s.isin(*NUMBER_KINDS) | s.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def string_value(v: Column) -> Column:
    """The text of a JSON string (NULL for any other kind)."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def boolean_value(v: Column) -> Column:
    """A JSON boolean (NULL for any other kind, so the string "true" is NULL)."""
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def numeric_string_value(text: Column) -> Column:
    """The double a numeric string reads as, by :data:`NUMERIC_STRING`; NULL otherwise."""
    t = F.trim(text)
    low = F.lower(t)
    inf = F.regexp_replace(low, r"^[+]", "")
    return (
        F.when(~text.rlike(NUMERIC_STRING), F.lit(None).cast("double"))
        .when(inf.isin("inf", "infinity"), F.lit(float("inf")))
        .when(inf.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(inf.isin("nan", "-nan"), F.lit(float("nan")))
        .otherwise(t.try_cast("double"))
    )


def numeric_value(v: Column) -> Column:
    """A JSON number, or a JSON string that reads as a decimal number, as double."""
    return F.coalesce(number_value(v), numeric_string_value(string_value(v)))


def _number_text(v: Column, string_pattern: str | None = None) -> Column:
    """A JSON number as text with all its digits, or the text of a string that matches the pattern; NULL otherwise."""
    s = F.schema_of_variant(v)
    number = F.when(s.isin(*NUMBER_KINDS) | s.startswith("DECIMAL"), F.try_variant_get(v, "$", "string"))
    if string_pattern is None:
        return number
    text = string_value(v)
    return F.coalesce(number, F.when(text.rlike(string_pattern), F.trim(text)))


def _digits_and_power(number: Column) -> tuple[Column, Column]:
    """A number's digits without zeros at either end (none for zero), and the power of ten they count."""
    part = lambda group: F.regexp_extract(number, r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", group)
    digits = F.concat(part(1), part(2))
    trimmed = F.regexp_replace(digits, "0+$", "")
    exponent = F.coalesce(part(3).try_cast("int"), F.lit(0))
    return F.regexp_replace(trimmed, "^0+", ""), exponent - F.length(part(2)) + F.length(digits) - F.length(trimmed)


def decimal_value(v: Column, precision: int = 10, scale: int = 2) -> Column:
    """A JSON number or numeric string rounded half up to ``scale``, once and from all its digits; NULL when not numeric or too large."""
    text = _number_text(v, r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return text.try_cast(f"decimal({precision},{scale})")


def int_value(v: Column) -> Column:
    """An integral JSON number, or a string holding one, that fits INT; NULL otherwise."""
    text = _number_text(v, INTEGRAL_STRING)
    digits, power = _digits_and_power(text)
    return F.when((digits == "") | (power >= 0), text.try_cast("decimal(38,0)").try_cast("int"))


def json_text(v: Column) -> Column:
    """A value as text, equal for equal values: strings bare, numbers without trailing zeros.

    Numbers beyond 20 digits before the point or 18 after it are written as digits and a power of ten.
    """
    number = _number_text(v)
    digits, power = _digits_and_power(number)
    plain = F.regexp_replace(F.regexp_replace(number.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    far = F.concat(F.when(number.startswith("-"), "-").otherwise(""), digits, F.lit("E"), power.cast("string"))
    near = (digits == "") | ((power >= -18) & (F.length(digits) + power <= 20))
    return F.coalesce(string_value(v), F.when(near, plain).otherwise(far), F.to_json(v))


def epoch_ms_instant(date_obj: Column) -> Column:
    """UTC instant of ``{"$date": ms}`` when ms is a JSON number in years 1..9999; NULL otherwise."""
    inner = F.try_variant_get(date_obj, "$['$date']", "variant")
    ms = number_value(inner)
    ok = (ms >= MIN_EPOCH_MS) & (ms <= MAX_EPOCH_MS)
    whole = ms.try_cast("bigint")
    return F.when(_as_object(date_obj).isNotNull() & ok, F.timestamp_millis(whole))


def oid_of(doc: Column) -> tuple[Column, Column]:
    """(string oid, oid present) from ``_id.$oid``: the first is NULL unless $oid is a JSON string."""
    return oid_from_members(_as_object(doc))


def oid_from_members(members: Column) -> tuple[Column, Column]:
    """:func:`oid_of` for a record already cast to its member map."""
    id_obj = _as_object(F.element_at(members, F.lit("_id")))
    oid = F.element_at(id_obj, F.lit("$oid"))
    has_oid = F.coalesce(F.map_contains_key(id_obj, F.lit("$oid")), F.lit(False))
    return string_value(oid), has_oid


def readable_lines(landing: DataFrame) -> DataFrame:
    """Landing lines with ``shallow`` and ``cut_negatives``, both NULL but for lines nested too deeply for the parser.

    For those, ``shallow`` is the text down to ``KEPT_DEPTH`` levels, which is all that any rule
    or table looks at except the search for negative values; ``cut_negatives`` holds the ones
    that lay deeper. Only lines with more than ``MAX_DEPTH`` opening brackets are read for it,
    and without any the plan has no Python step.
    """
    line = F.col("line")
    brackets = F.length(line) - F.length(F.translate(line, "[{", ""))
    may_be_deep = F.coalesce((F.length(line) > 2 * MAX_DEPTH) & (brackets > MAX_DEPTH), F.lit(False))
    lines = landing.select("file_path", "line_no", "line")
    kinds = {"shallow": "string", "cut_negatives": "array<struct<path:string,value:double>>"}
    plain = lambda rows: rows.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()])
    deep = lines.where(may_be_deep)
    if deep.isEmpty():
        return plain(lines)
    read = deep.mapInArrow(partial(walk.shallow_lines, depth=KEPT_DEPTH), plain(lines).schema)
    return plain(lines.where(~may_be_deep)).unionByName(read)


def scan_landing(landing: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every landing line with its entity, validity and parsed members.

    Columns: file_path, line_no, entity, is_valid, is_object, members (the
    record's top-level members, NULL unless it is an object), negative_hint
    (:func:`may_hold_negative` of the text), cut_negatives (negative values too
    deep for ``members``, see :func:`readable_lines`) and line (the original text,
    kept only for lines that are not records, which quarantine needs byte for byte,
    unless ``keep_text`` asks for all).
    Jobs checkpoint this scan, so it holds one copy of each record, not three.
    """
    # A repeated key keeps its last value, as JSON parsers commonly do; without
    # this setting Spark rejects such lines.
    landing.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid, value = strict_json(F.coalesce("shallow", "line"))
    parsed = readable_lines(landing).select(
        "file_path",
        "line_no",
        entity_of(F.col("file_path")).alias("entity"),
        "line",
        "cut_negatives",
        valid.alias("is_valid"),
        _as_object(value).alias("members"),
    )
    is_object = F.col("is_valid") & F.col("members").isNotNull()
    return parsed.select(
        "file_path",
        "line_no",
        "entity",
        "is_valid",
        is_object.alias("is_object"),
        "members",
        may_hold_negative(F.col("line")).alias("negative_hint"),
        "cut_negatives",
        F.when(F.lit(keep_text) | ~is_object, F.col("line")).alias("line"),
    )


def as_scanned(lines: DataFrame) -> DataFrame:
    """Raw landing lines parsed by :func:`scan_landing`; an already parsed scan is returned as is.

    Jobs parse a drop once, checkpoint the scan and hand it to every rule.
    """
    return lines if "is_valid" in lines.columns else scan_landing(lines)


def landing_records(landing: DataFrame) -> DataFrame:
    """Lines that are exactly one JSON object: file_path, line_no, entity, members, negative_hint, oid columns.

    Accepts raw lines, a parsed scan, or records already produced here.
    """
    if "has_oid" in landing.columns:
        return landing
    scanned = as_scanned(landing).where(F.col("is_object"))
    oid, has_oid = oid_from_members(F.col("members"))
    return scanned.select(
        "file_path",
        "line_no",
        "entity",
        "negative_hint",
        "cut_negatives",
        "members",
        oid.alias("oid_string"),
        has_oid.alias("has_oid"),
    )

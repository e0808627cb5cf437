"""Strict JSON decoding of raw payloads, and typed access to their fields.

A payload is accepted only when it is valid UTF-8 holding exactly one JSON
value by RFC 8259: no NaN or Infinity, no repeated object keys, nothing
after the value but white space.  Parsing uses Spark's variant type, which
already rejects NaN and repeated keys; one more check rejects trailing
content, which the JVM parser would otherwise ignore: after blanking string
literals, the text must end where its value ends and hold exactly as many
structural characters as the value written back out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string literal; possessive quantifiers make the match iterative, so
# long strings with many escapes cannot exhaust the regex engine's stack.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _blank_strings(text: Column) -> Column:
    """Replace every string literal by ""."""
    return F.regexp_replace(text, _STRING_LITERAL, '""')


_STRUCTURAL = "{}[]:,"


def _count_of(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    cls = "".join("\\" + c for c in chars)
    return F.length(F.regexp_replace(text, f"[^{cls}]+", ""))


def _structure_count(text: Column) -> Column:
    return _count_of(_blank_strings(text), _STRUCTURAL)


def _ends_like_value(text: Column, variant: Column) -> Column:
    """Nothing follows the first value (checked on text with strings blanked)."""
    return _ends_like_from(text, F.to_json(variant))


def decode(data: Column) -> Column:
    """Binary payload as text (bytes kept as they are)."""
    return data.cast("string")


def utf8_ok(data: Column) -> Column:
    return F.is_valid_utf8(decode(data))


def repaired_text(data: Column) -> Column:
    """Payload text with each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(decode(data))


def parse_strict(text: Column) -> Column:
    """Variant of ``text`` when it holds exactly one strict JSON value, else null."""
    v = F.try_parse_json(text)
    exact = (_structure_count(text) == _structure_count(F.to_json(v))) & _ends_like_value(text, v)
    return F.when(v.isNotNull() & exact, v)


def is_object(variant: Column) -> Column:
    return F.schema_of_variant(variant).startswith("OBJECT")


# Descriptions of the parse errors, for error-table rows.
ERROR_MESSAGES = {
    "invalid_utf8": "payload is not valid UTF-8",
    "invalid_json": "payload is not one strict JSON value",
    "not_object": "payload is not a JSON object",
}


def error_message(error_type: Column) -> Column:
    """The description of a parse error type (null for other values)."""
    expr = F.lit(None).cast("string")
    for key, msg in ERROR_MESSAGES.items():
        expr = F.when(error_type == key, F.lit(msg)).otherwise(expr)
    return expr


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(obj: Column, key: str) -> Column:
    """The value under a top-level key: SQL null when absent, variant null when JSON null."""
    return F.variant_get(obj, _path(key), "variant")


def present(obj: Column, key: str) -> Column:
    return field(obj, key).isNotNull()


def kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(kind(value) == "STRING", F.lit(False))


def is_null_value(value: Column) -> Column:
    """True for an absent key or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_number(value: Column) -> Column:
    k = kind(value)
    return F.coalesce(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | k.startswith("DECIMAL"), F.lit(False))


# How the parser types a number tells how it was written: an integer literal
# that fits a long is BIGINT, a literal with a fraction is DECIMAL (trailing
# zeros dropped, so 7224.0 is DECIMAL(4,0)), one with an exponent is DOUBLE.
# Integer literals beyond the long range are DECIMAL(p,0) with p of 19 or more.
_INTEGER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|[2-9]\d|\d{3,}),0\))$"
_FRACTION_KIND = r"^(DOUBLE|FLOAT|DECIMAL\(\d+,[1-9]\d*\)|DECIMAL\((1[0-8]|[1-9]),0\))$"


def is_integer_kind(k: Column) -> Column:
    return F.coalesce(k.rlike(_INTEGER_KIND), F.lit(False))


def is_fraction_kind(k: Column) -> Column:
    return F.coalesce(k.rlike(_FRACTION_KIND), F.lit(False))


def string_value(value: Column) -> Column:
    """The string of a JSON string value, else null."""
    return F.when(is_string(value), value.cast("string"))


def number_value(value: Column) -> Column:
    """The double of a JSON number, else null."""
    return F.when(is_number(value), value.try_cast("double"))


def object_of_text(text: Column) -> Column:
    """Parse text that must hold one JSON object; null otherwise."""
    inner = parse_strict(text)
    return F.when(is_object(inner), inner)


def as_map(obj: Column) -> Column:
    """A variant object as ``map<string, variant>``."""
    return F.try_variant_get(obj, "$", "map<string,variant>")


# -- staged parsing ------------------------------------------------------------
#
# Checks read the parsed value many times.  Parsing inside each check would
# parse a payload once per check, so parsing is done in stages that add
# columns: Spark keeps a column that later stages read more than once
# instead of inlining (and recomputing) its expression.

def materialize(df: DataFrame, **cols: Column) -> DataFrame:
    """Add computed columns that later steps read as plain values.

    The columns come out of a one-row generator, which the optimizer
    neither merges into later projections nor pushes filters through, so
    each expression is evaluated once per row however often it is read.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def with_json(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add ``{prefix}json`` (the parsed object) and ``{prefix}error`` for a text column.

    ``{prefix}error`` is null for one strict JSON object, else
    ``invalid_utf8``, ``invalid_json`` or ``not_object``.

    Spark's parser stops after the first value, so trailing content is
    checked separately on the text with string literals blanked.  An object
    holding no nested object or array, whose text ends with its only closing
    brace, has nothing after it; any other value is compared with its parsed
    form written back out (same count of structural characters, same end).
    """
    t = F.col(text)
    v, utf8, blank = f"{prefix}v", f"{prefix}utf8", f"{prefix}blank"
    df = materialize(df, **{utf8: F.coalesce(F.is_valid_utf8(t), F.lit(True))})
    df = materialize(df, **{v: F.when(F.col(utf8), F.try_parse_json(t))})
    df = materialize(df, **{blank: F.when(F.col(v).isNotNull(),
                                          F.trim(_blank_strings(t), F.lit(" \t\n\r")))})
    b = F.col(blank)
    flat_object = ((_count_of(b, "{") == 1) & (_count_of(b, "}") == 1) & (_count_of(b, "[") == 0)
                   & b.startswith("{") & b.endswith("}"))
    canonical = F.to_json(F.col(v))
    exact = F.when(flat_object, F.lit(True)).otherwise(
        (_count_of(b, _STRUCTURAL) == _structure_count(canonical)) & _ends_like_from(t, canonical))
    strict = F.col(v).isNotNull() & F.coalesce(exact, F.lit(False))
    error = (F.when(t.isNull(), F.lit("invalid_json"))
             .when(~F.col(utf8), F.lit("invalid_utf8"))
             .when(~strict, F.lit("invalid_json"))
             .when(~b.startswith("{"), F.lit("not_object")))
    df = materialize(df, **{f"{prefix}error": error})
    df = materialize(df, **{f"{prefix}json": F.when(F.col(f"{prefix}error").isNull(), F.col(v))})
    return df.drop(v, utf8, blank)


def _ends_like_from(text: Column, canonical_json: Column) -> Column:
    blanked = F.trim(_blank_strings(text), F.lit(" \t\n\r"))
    canonical = _blank_strings(canonical_json)
    last = F.substring(canonical, -1, 1)
    return (F.when(last.isin("}", "]"), F.substring(blanked, -1, 1) == last)
            .when(last == '"', blanked == F.lit('""'))
            .otherwise(blanked.rlike(r"^\S+$")))


def with_fields(df: DataFrame, obj: str, keys, prefix: str) -> DataFrame:
    """Add one column per top-level key (``{prefix}{key}``) and its kind (``{prefix}{key}__kind``)."""
    keys = list(dict.fromkeys(keys))
    df = materialize(df, **{f"{prefix}{k}": F.variant_get(F.col(obj), _path(k), "variant") for k in keys})
    return materialize(df, **{f"{prefix}{k}__kind": F.schema_of_variant(F.col(f"{prefix}{k}")) for k in keys})


class Fields:
    """Typed access to the columns added by ``with_fields``."""

    def __init__(self, prefix: str):
        self.prefix = prefix

    def value(self, key: str) -> Column:
        return F.col(f"{self.prefix}{key}")

    def kind(self, key: str) -> Column:
        return F.col(f"{self.prefix}{key}__kind")

    def present(self, key: str) -> Column:
        return self.value(key).isNotNull()

    def is_null(self, key: str) -> Column:
        v = self.value(key)
        return v.isNull() | F.coalesce(self.kind(key) == "VOID", F.lit(False))

    def is_string(self, key: str) -> Column:
        return F.coalesce(self.kind(key) == "STRING", F.lit(False))

    def string(self, key: str) -> Column:
        return F.when(self.is_string(key), self.value(key).cast("string"))

    def is_number(self, key: str) -> Column:
        k = self.kind(key)
        return F.coalesce(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                          | k.startswith("DECIMAL"), F.lit(False))

    def is_integer(self, key: str) -> Column:
        """A JSON number written as an integer literal."""
        return is_integer_kind(self.kind(key))

    def is_fraction(self, key: str) -> Column:
        """A JSON number written with a fraction or an exponent."""
        return is_fraction_kind(self.kind(key))

    def number(self, key: str) -> Column:
        return F.when(self.is_number(key), self.value(key).try_cast("double"))

    def numeric(self, key: str) -> Column:
        """A JSON number, or a string holding a decimal number, as a double."""
        text = self.string(key)
        return F.coalesce(self.number(key), F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double")))

    def text(self, key: str) -> Column:
        """The value as text (numbers as written back), null for absent or JSON null."""
        return F.when(~self.is_null(key), self.value(key).try_cast("string"))

    def render(self, key: str) -> Column:
        """Cell text: strings as is, whole numbers as integers, booleans as True or False, else JSON."""
        v, k = self.value(key), self.kind(key)
        d = v.try_cast("double")
        return (F.when(self.is_null(key), F.lit(None).cast("string"))
                .when(k == "STRING", v.cast("string"))
                .when(k == "BOOLEAN", F.initcap(v.cast("string")))
                .when(self.is_number(key) & (d == F.floor(d)), v.try_cast("decimal(38,0)").cast("string"))
                .otherwise(F.to_json(v)))

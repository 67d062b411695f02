"""Strict JSON payload codec as Spark column expressions.

The application decodes each payload with a default-configured JSON object
mapper bound to one value class.  ``decode_frame`` reproduces those rules
with built-in functions only, so decoding stays inside the JVM and whole-stage
code generation:

* a null payload, or the text ``null`` with white space around it, is a
  delete (a null value);
* otherwise the text must begin with one JSON object (leading white space
  allowed); anything after the object is ignored;
* field names must be exactly the class's fields; an unknown or wrongly
  cased name rejects the record; a repeated field takes its last value;
* text fields take a JSON string as is, a number gives its text as written
  and a boolean its name, null or missing gives null, an object or array
  rejects;
* the 32-bit integer field takes an integer in range, truncates a fraction
  toward zero, parses a string holding an integer, and gives 0 when null,
  missing, or the string "" or "null"; anything else rejects;
* the boolean field takes true or false, null or missing gives false;
* empty, malformed, single-quoted or non-object payloads reject.

The payload is parsed once into per-field VARIANT values, which keep each
field's JSON type; field names come from ``json_object_keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

# Parser options matching a default object mapper: no single quotes, no NaN
# or Infinity, no comments, no leading zeros, no unquoted names.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# The four white-space characters JSON allows around values.
_JSON_SPACE = " \t\n\r"

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _true(cond: Column) -> Column:
    """The condition with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def _lit_array(names: Sequence[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def _is_structured(type_name: Column) -> Column:
    return type_name.startswith("OBJECT") | type_name.startswith("ARRAY")


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def _number_text(text: Column, name: str) -> Column:
    """The last number given to field ``name`` in the payload's first object, as written.

    A parsed number has lost its zeros and exponent.  Escapes are blanked
    first, so every quote left begins or ends a string.  A letter of the
    field's name may itself be written as an escape, and its case is free:
    the strict rules reject other cases elsewhere.
    """
    written = "".join(f"(?:{letter}|__00{ord(letter.lower()):02x}|__00{ord(letter.upper()):02x})" for letter in name)
    plain = F.regexp_replace(text, r"(?s)\\.", "__")
    first = F.regexp_extract(plain, r'^[^"}]*+(?:"[^"]*+"[^"}]*+)*+', 0)
    numbers = F.regexp_extract_all(first, F.lit(rf'(?i)"{written}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.get(numbers, F.size(numbers) - 1)


def _text_field(v: Column, type_name: Column, name: str, text: Column):
    """(value, reason) for a text field held in a VARIANT."""
    value = F.try_variant_get(v, "$", "string")
    written = _number_text(text, name)
    exact = F.when(written.try_cast("double") == value.try_cast("double"), written)
    value = (F.when(_is_number(type_name), F.coalesce(exact, value))
             .when(type_name != "VOID", value))
    reason = F.when(_true(_is_structured(type_name)),
                    F.lit(f"{name}: object or array where text is expected"))
    return value, reason


def _no_number(v: Column, type_name: Column) -> Column:
    """Whether a number field is missing, null, or a text that counts as null."""
    string = F.try_variant_get(v, "$", "string")
    return _true(v.isNull() | (type_name == "VOID") | ((type_name == "STRING") & string.isin("", "null")))


def _int32_field(v: Column, type_name: Column, name: str, text: Column):
    """(value, reason) for a 32-bit integer field held in a VARIANT."""
    string = F.try_variant_get(v, "$", "string")
    missing = _no_number(v, type_name)
    # Numbers convert through a double, as the mapper does: a fraction
    # truncates toward zero, and the double must lie within 32 bits.
    as_double = F.try_variant_get(v, "$", "double")
    num_ok = _true(_is_number(type_name) & as_double.between(float(INT_MIN), float(INT_MAX)))
    # Any other string must hold a (signed) integer within 32 bits.
    digits = string.rlike("^[+-]?[0-9]+$")
    as_long = F.when(digits, F.regexp_replace(string, "^[+]?(-?)0*(?=[0-9])", "$1").try_cast("bigint"))
    text_ok = _true((type_name == "STRING") & as_long.between(INT_MIN, INT_MAX))
    value = (F.when(missing, F.lit(0))
             .when(num_ok, as_double.cast("int"))
             .when(text_ok, as_long.cast("int")))
    reason = F.when(~missing & ~num_ok & ~text_ok,
                    F.concat(F.lit(f"bad {name}: "),
                             F.coalesce(type_name, F.lit("?"))))
    return value, reason


def _flag_field(v: Column, type_name: Column, name: str, text: Column):
    """(value, reason) for a boolean field held in a VARIANT."""
    missing = _true(v.isNull() | (type_name == "VOID"))
    is_bool = _true(type_name == "BOOLEAN")
    value = (F.when(missing, F.lit(False))
             .when(is_bool, F.try_variant_get(v, "$", "boolean")))
    reason = F.when(~missing & ~is_bool,
                    F.concat(F.lit(f"bad {name}: "),
                             F.coalesce(type_name, F.lit("?"))))
    return value, reason


_FIELD_KINDS = {"text": _text_field, "int32": _int32_field, "flag": _flag_field}


def _parse_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}` variant" for n in names) + ", `_malformed` string"


def decode_frame(df: DataFrame, text_col: str, fields: Sequence[tuple[str, str]],
                 out: str = "d") -> DataFrame:
    """``df`` with ``out`` = the decoded struct of ``text_col``.

    The work is staged in projections: the parse and the field names; the
    per-field JSON types; per-field values and problems; the first problem;
    the status.  Each stage is referenced several times by the next, so the
    optimizer keeps them apart, every payload is parsed once and every
    expression stays small enough for generated code.  Filters on the
    result stay above the parse.
    """
    names = [n for n, _ in fields]
    text = F.col(text_col)
    staged = df.select("*",
                       F.from_json(text, _parse_schema(names), _PARSE_OPTIONS).alias("__parsed"),
                       F.json_object_keys(text).alias("__keys"))
    staged = staged.select("*", *[F.schema_of_variant(F.col("__parsed").getField(n)).alias(f"__type_{n}")
                                  for n in names])
    per_field = []
    for name, kind in fields:
        value, reason = _FIELD_KINDS[kind](F.col("__parsed").getField(name),
                                           F.col(f"__type_{name}"), name, text)
        per_field += [value.alias(f"__value_{name}"), reason.alias(f"__reason_{name}")]
    staged = staged.select(*df.columns, "__parsed", "__keys", *per_field)

    unknown = F.array_except(F.col("__keys"), _lit_array(names))
    is_delete = text.isNull() | (F.trim(text, F.lit(_JSON_SPACE)) == "null")
    parsed = F.col("__parsed")
    reason = (
        F.when(is_delete, F.lit(None))
        .when(text == "", F.lit("empty payload"))
        .when(F.substring(F.ltrim(text, F.lit(_JSON_SPACE)), 1, 1) != "{", F.lit("not a JSON object"))
        .when(parsed.isNull() | parsed.getField("_malformed").isNotNull(),
              F.lit("malformed JSON"))
        .when(F.size(unknown) > 0,
              F.concat(F.lit("unknown field: "), F.element_at(unknown, 1)))
        .otherwise(F.coalesce(*[F.col(f"__reason_{n}") for n in names])))
    staged = staged.select(*df.columns, *[F.col(f"__value_{n}") for n in names],
                           is_delete.alias("__delete"), reason.cast("string").alias("__reason"))
    status = (F.when(F.col("__delete"), F.lit("delete"))
              .when(F.col("__reason").isNotNull(), F.lit("reject"))
              .otherwise(F.lit("value")))
    staged = staged.select("*", status.alias("__status"))
    accepted = F.col("__status") == "value"
    verdict = F.struct(
        F.col("__status").alias("status"), F.col("__reason").alias("reason"),
        *[F.when(accepted, F.col(f"__value_{n}")).alias(n) for n in names])
    # A one-row generator ends the staging: filters on the verdict are not
    # pushed below it, so they never repeat the work above.
    return staged.select(*df.columns, F.inline(F.array(F.struct(verdict.alias(out)))))


def decode_any_case(df: DataFrame, text_col: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows whose payload reads by looser rules, with the ``fields`` as columns.

    As ``decode_frame``, but unknown fields are ignored, the case of a field's
    name doesn't matter (the last of several counts), and an array of one
    object is read as that object.  A number field must be given: rows where
    it is missing, null or an empty text are left out, like unreadable ones.
    """
    def last_given(name: str) -> Column:
        named = F.filter("__given", lambda entry: F.lower(entry["key"]) == name.lower())
        return F.try_element_at(named, F.lit(-1))["value"]

    options = {name: value for name, value in _PARSE_OPTIONS.items() if name != "columnNameOfCorruptRecord"}
    text = F.col(text_col)
    array = F.from_json(text, "array<map<string,variant>>", options)
    given = F.coalesce(F.from_json(text, "map<string,variant>", options), F.when(F.size(array) == 1, F.get(array, F.lit(0))))
    rows = df.withColumn("__given", F.map_entries(given)).where(F.col("__given").isNotNull())
    rows = rows.select(*df.columns, *(last_given(name).alias(f"__{name}") for name, _ in fields))
    rows = rows.select("*", *(F.schema_of_variant(f"__{name}").alias(f"__type_{name}") for name, _ in fields))
    readable, columns = F.lit(True), []
    for name, kind in fields:
        v, type_name = F.col(f"__{name}"), F.col(f"__type_{name}")
        value, reason = _FIELD_KINDS[kind](v, type_name, name, text)
        readable &= reason.isNull()
        if kind == "int32":
            readable &= ~_no_number(v, type_name)
        columns.append(value.alias(name))
    return rows.where(readable).select(*df.columns, *columns)


def encode_payload(fields: Sequence[tuple[str, Column]]) -> Column:
    """JSON object text with every field present; nulls written as null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields]),
                     {"ignoreNullFields": "false"})


# Text the application writes as the value of a deleted key.
DELETE_TEXT = "null"

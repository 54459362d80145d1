"""Strict parsing of untrusted text. Invalid values become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, DoubleType, StructType

from pricemart.functions.dates import parse_iso_date

# A plain cast would also accept literals such as "NaN" and type suffixes such as "1d".
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Matches a key's closing quote and a numeric value with a fraction or exponent. In valid JSON, a
# quote that follows a letter or digit always closes a string.
UNQUOTED_FLOAT_PATTERN = (
    r'"(?<=\w")[ \t\r\n]*+:[ \t\r\n]*+'
    r"(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))"
)
# Matches an opening bracket or brace, either literal or Unicode-escaped.
OPENING_BRACKET_PATTERN = r"[\[{]|(?<!\\)(?:\\\\)*+\\u00[57][bB]"


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, or null if invalid, e.g. ``3.0`` as an integer or 30 February."""
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    if isinstance(data_type, DoubleType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a ``select`` so that it is evaluated once per row.

    Spark inlines a plain projection into every downstream filter, but never inlines a generator.
    """
    return F.explode(F.array(expression))


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    schema_ddl: str,
    permissive: bool = True,
) -> DataFrame:
    """Parse ``text`` into struct ``output_col``, null unless it is exactly one valid JSON object.

    ``schema_ddl`` declares the fields to read. For duplicate keys, the last value is used. If
    ``permissive``, all leaf fields must be declared as strings and keep their original formatting,
    and a schema mismatch nulls only the affected field. Otherwise it nulls the whole object.
    """
    # Quote floats, or Spark's parser would normalize 20.000 to 20.0.
    payload = (
        F.regexp_replace(text, UNQUOTED_FLOAT_PATTERN, '":"$1"') if permissive else text
    )
    # The parser also ignores anything after the first value. To detect trailing content, wrap the
    # payload in two sentinels. They contain its own hash, so the payload can't forge them.
    sentinel_hash, envelope, parsed = (
        F.col(name) for name in ("_seal", "_envelope", output_col)
    )
    sentinel_json = F.concat(F.lit('{"_seal":"'), sentinel_hash, F.lit('"}'))
    items = [sentinel_json, F.lit(","), payload, F.lit(","), sentinel_json]
    df = df.withColumn("_seal", evaluate_once(F.md5(text))).withColumn(
        "_envelope", evaluate_once(F.concat(F.lit('{"items":['), *items, F.lit("]}")))
    )
    df = df.withColumn(
        output_col,
        evaluate_once(_parse_envelope(envelope, f"struct<_seal string, {schema_ddl}>")),
    )
    result = _extract_between_sentinels(
        parsed, parsed["items"]["_seal"], sentinel_hash
    ).dropFields("_seal")
    if permissive:
        # A single typed parse can't distinguish malformed JSON from a schema mismatch. Corrupt
        # records are rare, so reparse them one nesting level at a time.
        reparsed = _parse_envelope(
            F.regexp_replace(envelope, OPENING_BRACKET_PATTERN, "$0 "), "string"
        )
        df = df.withColumn(
            "_parts", evaluate_once(F.when(parsed["misfit"].isNotNull(), reparsed))
        )
        fallback_json = _extract_between_sentinels(
            F.col("_parts"), F.col("_parts.items"), sentinel_json
        )
        df = df.withColumn("_parts", fallback_json)
        result = F.coalesce(
            result,
            F.expr(_build_nested_parse_sql("_parts", StructType.fromDDL(schema_ddl))),
        )
    return df.withColumn(output_col, evaluate_once(result)).drop(
        "_seal", "_envelope", "_parts"
    )


def is_json(text: Column) -> Column:
    """Return whether the text is a single JSON value of any type, with no trailing content."""
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )
    return F.try_variant_get(parsed_array, "$[1]", "string").eqNullSafe(F.md5(text))


def _parse_envelope(envelope: Column, item_type: str) -> Column:
    return F.from_json(
        envelope, f"items array<{item_type}>, misfit string", STRICT_JSON_OPTIONS
    )


def _extract_between_sentinels(
    parsed: Column, values: Column, sentinel: Column
) -> Column:
    is_valid = (
        (F.array_size(values) == 3)
        & (F.get(values, 0) == sentinel)
        & (F.get(values, 2) == sentinel)
    )
    return F.when(parsed["misfit"].isNull() & is_valid, F.get(parsed["items"], 1))


def _build_nested_parse_sql(json_expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that recursively parses a nested value the JSON parser returned as a string.

    The caller inserts a space after every opening bracket. The parser strips it from objects and
    arrays but preserves it in strings, which distinguishes them from strings that contain JSON.
    """
    lambda_var = f"part{depth}"
    if isinstance(data_type, ArrayType):
        element_sql = _build_nested_parse_sql(
            lambda_var, data_type.elementType, depth + 1
        )
        array_sql = f"transform(from_json({json_expr}, 'array<string>'), {lambda_var} -> {element_sql})"
        return rf"if({json_expr} RLIKE r'^\[[^ ]', {array_sql}, NULL)"
    if isinstance(data_type, StructType):
        string_schema = ", ".join(f"{name} string" for name in data_type.names)
        fields_sql = ", ".join(
            f"'{field.name}', {_build_nested_parse_sql(f'{lambda_var}.{field.name}', field.dataType, depth + 1)}"
            for field in data_type
        )
        parsed_sql = f"array(from_json({json_expr}, '{string_schema}'))"
        struct_sql = (
            f"transform({parsed_sql}, {lambda_var} -> named_struct({fields_sql}))"
        )
        return rf"if({json_expr} RLIKE r'^\{{[^ ]', {struct_sql}[0], NULL)"
    return rf"regexp_replace({json_expr}, r'([\[{{]) ', '$1')"

"""Permissive parsing of schemaless JSON: an invalid field becomes null without affecting other fields.

Numeric fields accept a JSON number or a quoted plain decimal; any other value is invalid. Integer fields
round half away from zero. String fields return non-string values as their
JSON text.
"""

from collections.abc import Iterator
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, DoubleType, NumericType, StructType

from airledger.session import apply_required_settings

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's parser ignores content after the first value. To detect it, wrap the input in an array whose second
# element must be this marker. The marker is random, so the input cannot forge it or reopen the wrapper.
_END_MARKER = f"end_{token_hex(8)}"

# Patterns matched against a field's JSON text. The limit of 308 integer digits avoids overflowing a double.
_UNQUOTED_NUMBER = r"^-?\d"
_QUOTED_DECIMAL = r'^"-?\d{1,308}(\.\d+)?"\z'
_QUOTED_BASE64 = r'^"(?!\d{4})[A-Za-z0-9+/]{2}([A-Za-z0-9+/][A-Za-z0-9+/=]|==)"\z'

_DATE_AND_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONED_TIME = _DATE_AND_TIME + r"(Z|[+-]\d\d:\d\d)\z"
_ZONELESS_TIME = _DATE_AND_TIME + r"\z"


def with_parsed_json(df: DataFrame, json_col: str, schema_ddl: str) -> DataFrame:
    """Parse `json_col` with `schema_ddl` into `document`, which is null unless the input is exactly one JSON object.

    Nearly all records match the schema and need only one typed parse. The rest are reparsed into the
    `misfit` column, with numeric fields as variants, and then cast field by field. Fields declared as
    `variant` in the schema are left unconverted; read them with `read_number` or
    `read_hundredths`.

    Extract fields with `prevent_reevaluation` before filtering on them.
    """
    apply_required_settings(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    parsed = f"get(_typed.{_END_MARKER}, 0)"
    is_complete = f"get(_typed.{_END_MARKER}, 1).{_END_MARKER}"
    # The typed parse silently converts numbers that overflow a double to infinity.
    finite_checks = (
        f"abs({path}) IS DISTINCT FROM double('inf')"
        for path in _double_field_paths(parsed, schema)
    )
    matches_schema = " AND ".join(
        ["_typed.flaw IS NULL", is_complete, f"{parsed} IS NOT NULL", *finite_checks]
    )
    fields = ", ".join(f"{parsed}.{name} AS {name}" for name in schema.names)
    fallback = when(expr(matches_schema), None).when(
        _is_single_object(json_col),
        _parse_json(col(json_col), _to_variant_schema(schema)),
    )
    # The lambda keeps this rarely used cast out of codegen; otherwise the generated code is too large for the JIT.
    fallback_cast = f"transform(array(misfit), untyped -> {_variant_cast_sql('untyped', schema)})[0]"
    return (
        df.withColumn("_typed", _parse_with_schema(json_col, schema))
        .withColumn("misfit", fallback)
        .selectExpr(
            "* EXCEPT (_typed)",
            f"if({matches_schema}, struct({fields}), {fallback_cast}) AS document",
        )
    )


def with_json_variant(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into a variant `document`, which is null unless the input is exactly one JSON object."""
    apply_required_settings(df.sparkSession)
    parsed_df = prevent_reevaluation(
        df, _values=try_parse_json(_wrap_with_end_marker(json_col))
    )
    is_complete = try_variant_get("_values", "$[1]", "string") == _END_MARKER
    document = when(
        is_complete & _starts_with_object(json_col),
        try_variant_get("_values", "$[0]", "variant"),
    )
    return parsed_df.withColumn("document", document).drop("_values")


def prevent_reevaluation(
    df: DataFrame, *existing_cols: str, **new_cols: Column
) -> DataFrame:
    """Ensure that expensive columns, existing or new, are evaluated only once per row.

    Catalyst inlines projected expressions into each filter during predicate pushdown. It cannot push
    these filters through a generator, so the columns are exploded from a single-element array.
    """
    names = ", ".join([*existing_cols, *new_cols])
    return df.withColumns(new_cols).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def has_value(path: str) -> Column:
    """Check that a variant field is neither missing nor JSON null, whether or not its value is valid."""
    return expr(f"{path} IS NOT NULL AND NOT is_variant_null({path})")


def read_number(path: str, data_type: str = "double") -> Column:
    """Parse a variant field as a number. Decimal types round the original digits half away from zero."""
    return expr(_number_cast_sql(path, data_type))


def read_hundredths(path: str) -> Column:
    """Parse a variant field as a number, also accepting the four-character base64 CDC encoding of a scale-2 decimal."""
    decoded = when(
        to_json(path).rlike(_QUOTED_BASE64), decode_decimal(f"string({path})", scale=2)
    )
    return coalesce(read_number(path), decoded)


def decode_decimal(encoded: str, scale: int) -> Column:
    """Decode a base64-encoded decimal of up to eight big-endian two's-complement bytes to a double."""
    hex_digits = f"hex(unbase64({encoded}))"
    left_aligned = f"bigint(conv(rpad({hex_digits}, 16, '0'), 16, -10))"
    return expr(
        f"shiftright({left_aligned}, 64 - 4 * length({hex_digits})) / {10**scale}"
    )


def read_timestamp(path: str) -> Column:
    """Parse an ISO 8601 string field with optional fractional seconds, assuming UTC if it has no time zone."""
    return expr(
        f"try_cast(CASE WHEN {path} RLIKE r'{_ZONED_TIME}' THEN {path} "
        f"WHEN {path} RLIKE r'{_ZONELESS_TIME}' THEN {path} || 'Z' END AS timestamp)"
    )


def _parse_json(json_col: Column, schema_ddl: str, **options: str) -> Column:
    return from_json(json_col, schema_ddl, _STRICT_JSON_OPTIONS | options)


def _parse_with_schema(json_col: str, schema: StructType) -> Column:
    """Parse into a struct with an array of the values and the end marker, plus the corrupt-record field `flaw`."""
    wrapped = concat(
        lit(f'{{"{_END_MARKER}":['), json_col, lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    element_schema = StructType(list(schema)).add(_END_MARKER, "boolean")
    wrapper_ddl = f"{_END_MARKER} array<{element_schema.simpleString()}>, flaw string"
    return _parse_json(wrapped, wrapper_ddl, columnNameOfCorruptRecord="flaw")


def _wrap_with_end_marker(json_col: str) -> Column:
    """Wrap the input in a JSON array whose last element is the end marker."""
    return expr(f"""'[' || {json_col} || ',"{_END_MARKER}"]'""")


def _starts_with_object(json_col: str) -> Column:
    return col(json_col).rlike(r"^\s*\{")


def _is_single_object(json_col: str) -> Column:
    return _starts_with_object(json_col) & (
        get(_parse_json(_wrap_with_end_marker(json_col), "array<string>"), 1)
        == _END_MARKER
    )


def _double_field_paths(path: str, data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _double_field_paths(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, DoubleType):
        yield path


def _to_variant_schema(data_type: DataType) -> str:
    """Return the type's DDL with numeric types replaced by variants, which preserve the original digits and quoting."""
    if isinstance(data_type, StructType):
        fields = (
            f"{field.name}: {_to_variant_schema(field.dataType)}" for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return "variant" if isinstance(data_type, NumericType) else data_type.simpleString()


def _variant_cast_sql(path: str, data_type: DataType) -> str:
    """Build SQL that casts a value from `_to_variant_schema(data_type)` to `data_type`."""
    if isinstance(data_type, StructType):
        fields = (
            f"{_variant_cast_sql(f'{path}.{field.name}', field.dataType)} AS {field.name}"
            for field in data_type
        )
        return f"if({path} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(data_type, DoubleType):
        return _number_cast_sql(path, "double")
    if isinstance(data_type, NumericType):
        return f"try_cast({_number_cast_sql(path, 'decimal(38,0)')} AS {data_type.simpleString()})"
    return path


def _number_cast_sql(path: str, data_type: str) -> str:
    # Casting a variant is slower than serializing it to JSON, so only the rare quoted number is cast.
    json_text = f"to_json({path})"
    return (
        f"try_cast(CASE WHEN {json_text} RLIKE r'{_UNQUOTED_NUMBER}' THEN {json_text} "
        f"WHEN {json_text} RLIKE r'{_QUOTED_DECIMAL}' THEN string({path}) END AS {data_type})"
    )

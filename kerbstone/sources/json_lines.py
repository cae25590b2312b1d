"""Parse JSON Lines into typed rows. A type mismatch nulls only the affected field.

Lines are parsed into Spark's variant type, which preserves whether a value was written as a string or as a
number. A struct schema would silently coerce one to the other.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.text import map_values
from kerbstone.operators.columns import evaluate_once
from kerbstone.sources.delimited import collect_inferred_schema
from kerbstone.sources.landing import LINE_ID, UTF_8, decode_bytes
from kerbstone.sources.parsed import ParsedLines, column_names

# Keep the last value of a duplicate key. Without this setting, Spark treats the line as invalid.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "float",
    "DOUBLE": "float",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def string_field(*path: str) -> Column:
    """Return the field at `path` if it is a JSON string, otherwise null."""
    return _cast_variant(_get_field(*path), "string", "STRING")


def integer_field(*path: str) -> Column:
    """Return the field at `path` if it is a 64-bit JSON integer, otherwise null."""
    return _cast_variant(_get_field(*path), "bigint", "BIGINT")


def string_list_field(*path: str) -> Column:
    """Return the field at `path` if it is an array containing only strings and nulls, otherwise null."""
    return _cast_variant(
        _get_field(*path), "array<string>", "ARRAY<STRING>", "ARRAY<VOID>"
    )


def digits_field(name: str) -> Column:
    """Return a top-level field as a string if it is a JSON integer of any size, otherwise null."""
    return F.coalesce(
        integer_field(name).cast("string"),
        _extract_big_integer(_get_field(name), F.lit(name)),
    )


def other_fields(known_fields: Collection[str]) -> Column:
    """Return the non-null top-level fields not in `known_fields` as a JSON object, or null if there are none."""
    extra_fields = F.map_filter(
        "record",
        lambda name, value: ~name.isin(*known_fields) & ~F.is_variant_null(value),
    )
    return F.nullif(F.to_json(extra_fields), F.lit("{}"))


def parse_json_lines(lines: DataFrame, columns: Mapping[str, Column]) -> ParsedLines:
    """Parse each line that is a JSON object into a row, using `columns` expressions built with this module.

    Empty lines are skipped and all other lines are rejected.
    """
    return ParsedLines.of(
        _validate_lines(lines),
        LINE_ID,
        (value.alias(name) for name, value in columns.items()),
    )


def infer_columns(lines: DataFrame) -> dict[str, Column]:
    """Cast each top-level field to the narrowest type that fits all its values. Objects and mixed types become strings."""
    schema = collect_inferred_schema(_infer_column_types(_validate_lines(lines)))
    return {
        name: _get_field(field).cast(schema[field])
        for field, name in column_names(schema).items()
    }


def build_json_text_columns(
    lines: DataFrame, existing_columns: Collection[str] = ()
) -> dict[str, Column]:
    """Serialise each top-level field as canonical JSON, so that equal values produce equal strings."""
    fields = [
        row.key
        for row in _explode_fields(_validate_lines(lines))
        .select("key")
        .distinct()
        .collect()
    ]
    aliases = column_names(fields, existing_columns)
    return {
        name: F.nullif(F.to_json(_get_field(field)), F.lit("null"))
        for field, name in aliases.items()
    }


def field_types(lines: DataFrame) -> DataFrame:
    """Return `file_name`, `field_name` and `json_type` for every top-level field of each valid line."""
    json_type = map_values(
        F.regexp_extract(F.schema_of_variant("value"), r"\A[A-Z]+", 0), _JSON_TYPES
    )
    is_big_integer = _extract_big_integer(F.col("value"), F.col("key")).isNotNull()
    return _explode_fields(_validate_lines(lines)).select(
        "file_name",
        F.col("key").alias("field_name"),
        F.when(is_big_integer, "integer").otherwise(json_type).alias("json_type"),
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines with their decoded `text` and either a parsed `record` or a rejection `reason`."""
    decoded_df = lines.filter(F.length("raw_line") > 0).withColumn(
        "text", decode_bytes(F.col("raw_line"), UTF_8)
    )
    # The parser ignores trailing content, so wrap in an array: the sentinel is second only after exactly one complete value.
    sentinel = F.xxhash64("raw_line")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "text", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get("sealed", "$[1]", "bigint") == sentinel
    record = F.when(
        is_single_value, F.try_variant_get("sealed", "$[0]", "map<string, variant>")
    )
    reject_reason = F.when(F.col("text").isNull(), f"not valid {UTF_8}").when(
        F.col("record").isNull(), "not a JSON object"
    )
    return evaluate_once(
        decoded_df.withColumn("sealed", wrapped), {"record": record}
    ).withColumn("reason", reject_reason)


def _explode_fields(validated_df: DataFrame) -> DataFrame:
    return validated_df.select("file_name", "text", F.explode("record"))


def _infer_column_types(validated_df: DataFrame) -> DataFrame:
    variant_type = F.col("kind")
    types_df = _explode_fields(validated_df).select(
        F.col("key").alias("column_name"), F.schema_of_variant("value").alias("kind")
    )

    def all_types_match(pattern: str) -> Column:
        return F.every(variant_type.rlike(rf"\A(?:VOID|{pattern})\z"))

    inferred_type = (
        F.when(all_types_match("STRING"), "string")
        .when(all_types_match("BOOLEAN"), "boolean")
        .when(all_types_match("BIGINT"), "bigint")
        .when(all_types_match("BIGINT|DOUBLE|DECIMAL.*"), "double")
        .when(all_types_match("ARRAY<(?:STRING|VOID)>"), "array<string>")
        .otherwise("string")
    )
    return types_df.groupBy("column_name").agg(inferred_type.alias("inferred_type"))


def _get_field(name: str, *nested_keys: str) -> Column:
    value = F.col("record")[name]
    for key in nested_keys:
        value = value.try_cast("map<string, variant>")[key]
    return value


def _cast_variant(value: Column, spark_type: str, *variant_types: str) -> Column:
    return F.when(
        F.schema_of_variant(value).isin(*variant_types), value.try_cast(spark_type)
    )


def _extract_big_integer(value: Column, name: Column) -> Column:
    """Extract an integer wider than 64 bits as a string. A variant cannot tell it from a float, so the text is reparsed."""
    overflows_int64 = F.schema_of_variant(value).rlike(r"\A(?:DECIMAL|DOUBLE)") & (
        F.abs(value.try_cast("double")) >= 2.0**63
    )
    return F.when(
        overflows_int64,
        F.regexp_substr(
            F.from_json("text", "map<string, string>")[name], F.lit(r"\A-?\d+\z")
        ),
    )

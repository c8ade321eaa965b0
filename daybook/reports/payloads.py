"""Schema drift detection for raw API order records. The drift is no longer visible in typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from daybook import schemas

_OPTIONAL_FIELDS = ("product", "unit_price")
# Maps the first character of a serialized JSON value to its type. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def field_drift(records: DataFrame) -> DataFrame:
    """Count records by `dt`, top-level `field_name` and `json_type`, and label each group with a `finding`.

    `records` must have a JSON `text` column. The finding is 'unknown' for an undeclared field,
    'missing' for a required field that is null or 'absent', 'wrong_type', or 'ok'. Records with the
    same fields and types are aggregated before the shuffle, so only the distinct schemas are exploded.
    """
    expected_types = {
        field.name: "number" if isinstance(field.dataType, NumericType) else "string"
        for field in StructType.fromDDL(schemas.ORDER_PAYLOAD)
    }

    def make_field(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def infer_json_type(value: Column) -> Column:
        first_character = F.left(F.coalesce(F.to_json(value), F.lit("null")), F.lit(1))
        return F.coalesce(
            _map_literal(_JSON_TYPE_BY_FIRST_CHAR)[first_character], F.lit("number")
        )

    entries = F.map_entries(F.from_json("text", "map<string, variant>"))
    observed_fields = F.array_distinct(
        F.transform(
            entries,
            lambda entry: make_field(entry["key"], infer_json_type(entry["value"])),
        )
    )
    absent_names = F.array_except(F.lit(list(expected_types)), "shape.field_name")
    absent_fields = F.transform(
        absent_names, lambda name: make_field(name, F.lit("absent"))
    )

    name = F.col("field_name")
    json_type = F.col("json_type")
    is_null_or_absent = json_type.isin("null", "absent")
    finding = (
        F.when(~name.isin(*expected_types), "unknown")
        .when(is_null_or_absent & ~name.isin(*_OPTIONAL_FIELDS), "missing")
        .when(
            ~is_null_or_absent & (json_type != _map_literal(expected_types)[name]),
            "wrong_type",
        )
        .otherwise("ok")
    )
    return (
        records.groupBy("dt", F.coalesce(observed_fields, F.array()).alias("shape"))
        .count()
        .select("dt", "count", F.inline(F.concat("shape", absent_fields)))
        .groupBy("dt", "field_name", "json_type")
        .agg(F.sum("count").alias("records"))
        .withColumn("finding", finding)
    )


def _map_literal(entries: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))

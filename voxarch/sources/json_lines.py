"""Read and write the JSON Lines directories used to pass records between stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from voxarch.sources.filesystem import escape_glob

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_lines(lines: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse each line into a ``record`` struct, which is null unless the line is exactly one complete JSON object.

    Spark's parser stops after the first value, so it accepts concatenated records and trailing garbage.
    To reject these, the line is parsed as the first element of an array whose second element is a
    sentinel holding the line's hash. The parser only reaches the sentinel if the line is well-formed.
    """
    sentinel = F.xxhash64(column)
    wrapped = F.concat(
        F.lit("["), column, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    item_schema = StructType([*schema.fields, StructField("_seal", LongType())])
    # The explode blocks predicate pushdown, which would otherwise re-parse the line for every field.
    parsed = lines.withColumn(
        "items",
        F.explode(
            F.array(F.from_json(wrapped, ArrayType(item_schema), _STRICT_JSON_OPTIONS))
        ),
    )
    record = F.when(
        F.get("items", 1)["_seal"] == sentinel, F.get("items", 0).dropFields("_seal")
    )
    return parsed.withColumn("record", record).drop("items")


def scan_stage_json(
    spark: SparkSession, input_dir: str, schema: StructType | None = None
) -> DataFrame:
    """Read the records in a JSON Lines directory.

    With a schema, lines that are not exactly one JSON object are dropped, missing fields are null
    and an empty directory returns no rows. Without one, Spark infers the schema in an extra pass.
    """
    if schema is None:
        return spark.read.json(escape_glob(input_dir))
    lines = parse_json_lines(spark.read.text(escape_glob(input_dir)), "value", schema)
    return lines.filter(F.col("record").isNotNull()).select("record.*")


def sink_json_overwrite(records: DataFrame, output_dir: str) -> None:
    """Overwrite a directory with the records as JSON Lines, omitting null fields."""
    records.write.json(str(output_dir), mode="overwrite", ignoreNullFields=True)

"""Strict parsing of JSON response bodies. Malformed bodies are rejected in full."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.numeric import finite_or_null

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(body: Column | str) -> Column:
    """Parse the body as a variant. Return null unless it is exactly one well-formed JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the body
    is wrapped in an array with its own SHA-256 digest as a sentinel. A body can't contain its own
    digest, so the sentinel is the second element only if there is no trailing content.
    """
    digest = F.sha2(body, 256)
    wrapped_json = F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]'))
    parsed = F.from_json(wrapped_json, "array<variant>", STANDARD_JSON)

    def extract_single_value(values: Column) -> Column:
        return F.when(
            cast_to_schema(F.get(values, 1), "string") == digest, F.get(values, 0)
        )

    # Bind the array to a lambda variable so the JSON is parsed once instead of once per use.
    return F.transform(F.array(parsed), extract_single_value)[0]


def cast_to_schema(value: Column | str, schema: str) -> Column:
    """Cast a variant to `schema`, setting only the parts that can't be cast to null."""
    return F.try_variant_get(value, "$", schema)


def json_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", cast_to_schema(value, "string")
    )


def json_number(value: Column) -> Column:
    """Return a finite JSON number as a double. Anything else, even a numeric string, is null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, finite_or_null(cast_to_schema(value, "double")))

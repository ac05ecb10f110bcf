"""Monthly inflation rates parsed from the publisher's JSON API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    sha2,
)

from motorlake.sources.storage import StagingArea

INFLATION_SCHEMA = (
    "response_id bigint, date_key bigint, data date, ipca_mensal_pct double"
)
SERIES_START = "2001-01-01"

_RECORD_SCHEMA = "_data string, _valor string"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_UNQUOTED_NUMBER_PATTERN = (
    r'("valor"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)
_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per valid record, converting percentages to fractions.

    Responses that are not complete JSON arrays are skipped. Bad records are dropped individually.
    """
    # Quote bare numbers to preserve their original text; the JSON parser would reformat them.
    body = regexp_replace("body", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    # The parser returns both objects and strings as text; prefix strings with "_" to tell which.
    body = regexp_replace(body, _JSON_STRING_PATTERN, '"_$1"')
    # The parser ignores content after an array. Detect it by appending the body's hash as an
    # end sentinel, since a body cannot contain its own hash.
    wrapped_body = concat(lit("["), body, lit(', ["'), sha2("body", 256), lit('"]]'))
    records = (
        responses.withColumn(
            "parts",
            from_json(wrapped_body, "array<array<string>>", _STRICT_JSON_OPTIONS),
        )
        .filter("size(parts) = 2 AND get(parts, 1) = array(sha2(body, 256))")
        .select("response_id", explode(get("parts", 0)).alias("text"))
        .filter(col("text").startswith("{"))
        .select(
            "response_id",
            from_json("text", _RECORD_SCHEMA, _STRICT_JSON_OPTIONS).alias("record"),
        )
        .selectExpr(
            "response_id",
            "substr(record._data, 2) data",
            "substr(record._valor, 2) valor",
        )
    )
    return (
        records.filter(
            col("data").rlike(_DATE_PATTERN) & col("valor").rlike(_DECIMAL_PATTERN)
        )
        .withColumn(
            "data", regexp_replace("data", _DATE_PATTERN, "$3-$2-$1").try_cast("date")
        )
        .filter(f"data >= DATE '{SERIES_START}'")
        .selectExpr(
            "response_id",
            "year(data) * 100L + month(data) AS date_key",
            "data",
            "try_cast(valor AS double) / 100 AS ipca_mensal_pct",
        )
    )


def monthly_rates(inflation: DataFrame) -> DataFrame:
    """Return one rate per calendar month, taking the maximum when responses conflict."""
    return inflation.groupBy("date_key").agg(
        F.max("ipca_mensal_pct").alias("ipca_mensal_pct")
    )


def write_inflation(responses: DataFrame, root: str) -> DataFrame:
    """Overwrite ``root/inflation`` with the parsed responses and return the written table."""
    spark = responses.sparkSession
    with StagingArea(spark, root) as staging:
        parse_responses(responses).write.parquet(staging.path("inflation"))
        staging.publish("inflation", replace=True)
    return spark.read.schema(INFLATION_SCHEMA).parquet(f"{root}/inflation")

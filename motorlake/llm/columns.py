"""Column expressions and DataFrame helpers shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    pmod,
    sha2,
    substr,
    substring,
    unhex,
    xxhash64,
)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def fingerprint(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a join key. Null is treated as empty."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def deterministic_random(*columns: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across runs and retries."""
    return pmod(xxhash64(*columns), lit(1 << 53)) / (1 << 53)


def bounded_sample(df: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows out of ``total_rows``, independent of partitioning.

    A deterministic filter runs before the shuffle, so only about ``max_rows`` rows reach one task.
    """
    sample_key = deterministic_random(*df.columns)
    return (
        df.filter(sample_key * total_rows < max_rows)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def excerpt(text: Column | str, length: Column | int) -> Column:
    """Return a substring of up to ``length`` characters at an offset derived from the text's hash."""
    length = lit(length)
    num_offsets = greatest(F.length(text) - length + 1, lit(1))
    return substr(text, (pmod(xxhash64(text), num_offsets) + 1).cast("int"), length)

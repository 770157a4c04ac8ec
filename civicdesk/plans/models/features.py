"""Features available at the time a request is created.

Models may use only the complaint, location, channel and creation time. Agency, status, closure and
resolution are outcomes, and using them would cause target leakage.
"""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def category_token(*columns: str) -> Column:
    """Combine the trimmed, uppercased values of ``columns`` into one token, preserving nulls."""
    cleaned = [F.upper(F.trim(name)).alias(name) for name in columns]
    return F.to_json(F.struct(*cleaned), {"ignoreNullFields": "false"})


def token(name: str, value: Column) -> Column:
    """Format a derived value as a ``name=value`` token."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def feature_tokens(*extra_tokens: Column) -> Column:
    """Build an array with one token per categorical feature. Requires ``created_at``."""
    columns = (
        "complaint_type",
        "descriptor",
        "location_type",
        "borough",
        "open_data_channel_type",
    )
    return F.array(
        *[token(name, F.upper(F.trim(name))) for name in columns],
        token("weekday", F.weekday("created_at")),
        *extra_tokens,
    )


def hash_tokens(tokens: Column, num_buckets: int) -> Column:
    """Hash tokens into ``num_buckets`` buckets to bound cardinality, as the ``slots`` column."""

    def hash_to_bucket(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(num_buckets)).cast("string")

    return F.transform(tokens, hash_to_bucket).alias("slots")


def build_count_vectorizer(num_buckets: int, output_col: str) -> CountVectorizer:
    """Build a vectorizer for :func:`hash_tokens` output, with one dimension per bucket in use."""
    return CountVectorizer(
        inputCol="slots", outputCol=output_col, vocabSize=num_buckets
    )

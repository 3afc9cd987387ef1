"""Labelled sparse feature vectors in LIBSVM format: `label index:value index:value ...`.

Spark's built-in LIBSVM reader fails on the first malformed line. This parser skips such lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_arrays,
    regexp_extract_all,
    struct,
    substring_index,
)

from cartlake.functions.evaluation import prevent_filter_pushdown
from cartlake.sources.tables import read_table

NUM_FEATURES = 20
NUM_LABELS = 3

_SAMPLE_PATTERN = r"\A(?:0|[1-9]\d{0,8})(?: \d{1,9}:[+-]?\d++(?:\.\d++)?)*+\z"


def parse_samples(
    lines: DataFrame, num_features: int = NUM_FEATURES, num_labels: int = NUM_LABELS
) -> DataFrame:
    """Replace the `line` column with its parsed `label`, 1-based `indices` and `feature_values`.

    A line is kept if its label is below `num_labels` and its indices are strictly increasing and
    between 1 and `num_features`.
    """
    label = substring_index("line", " ", 1).cast("int")
    indices = regexp_extract_all("line", lit(r" (\d+)")).cast("array<int>")
    values = regexp_extract_all("line", lit(r":(\S+)")).cast("array<double>")
    sample = struct(
        label.alias("label"), indices.alias("indices"), values.alias("feature_values")
    )
    well_formed = lines.filter(col("line").rlike(_SAMPLE_PATTERN))
    parsed = well_formed.withColumn("sample", prevent_filter_pushdown(sample)).select(
        "*", "sample.*"
    )
    ascending_in_range = (
        f"indices = array_intersect(sequence(1, {num_features}), indices)"
    )
    return parsed.filter(f"label < {num_labels} AND {ascending_in_range}").drop(
        "line", "sample"
    )


def with_dense_features(
    samples: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Replace sparse indices and values with a dense, zero-filled `features` array."""
    values = ", ".join(
        f"coalesce(given[{index}], 0D)" for index in range(1, num_features + 1)
    )
    return (
        samples.withColumn("given", map_from_arrays("indices", "feature_values"))
        .withColumn("features", expr(f"array({values})"))
        .drop("indices", "feature_values", "given")
    )


def read_sample_files(
    spark: SparkSession,
    path: str,
    num_features: int = NUM_FEATURES,
    num_labels: int = NUM_LABELS,
) -> DataFrame:
    """Read a text file or a directory of text files and parse it with `parse_samples`."""
    return parse_samples(spark.read.text(path).toDF("line"), num_features, num_labels)


def sparse_features_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored order features as typed samples; label 0 is kept, 1 cancelled, 2 returned."""
    return parse_samples(read_table(spark, data_dir, "feature_lines"))


PARSED_SAMPLES_SQL = r"""
WITH shaped AS (
    SELECT line_id, line[1]::INT AS label, string_split(line, ' ')[2:] AS pairs
    FROM feature_lines WHERE regexp_full_match(line, '[012]( \d{1,9}:[+-]?\d+(\.\d+)?)*')
),
typed AS (
    SELECT line_id, label, [split_part(pair, ':', 1)::INT FOR pair IN pairs] AS indices,
           [split_part(pair, ':', 2)::DOUBLE FOR pair IN pairs] AS feature_values
    FROM shaped
)
SELECT * FROM typed WHERE indices = [i::INT FOR i IN range(1, 21) IF list_contains(indices, i)]
"""

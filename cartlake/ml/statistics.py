"""Feature correlations and chi-square tests of independence between features and the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    forall,
    inline,
    java_method,
    lit,
    posexplode,
    signum,
    when,
)

from cartlake.ml.samples import (
    NUM_FEATURES,
    PARSED_SAMPLES_SQL,
    sparse_features_read,
    with_dense_features,
)
from cartlake.operators.joins import join_dimension
from cartlake.operators.windows import SlicedWindow
from cartlake.sources.parquet import store

CATEGORICAL_FEATURES = (15, 16, 17, 18, 19, 20)


def compute_correlation_matrix(vectors: DataFrame, num_features: int) -> DataFrame:
    """Compute Pearson's `r` for each 1-based `feature_i` and `feature_j` of the `features` array.

    The diagonal is 1, and off-diagonal entries are NaN for constant features. Returns no rows for
    fewer than two vectors. The data is scanned once; each task shuffles one covariance matrix.
    """
    covariances = ", ".join(
        f"covar_pop(value, features[{index}])" for index in range(num_features)
    )
    stats = (
        vectors.select("features", posexplode("features").alias("i", "value"))
        .groupBy("i")
        .agg(
            expr("count(*) AS samples"),
            expr(
                "IF(min(value) < max(value), stddev_pop(value), double('NaN')) AS deviation"
            ),
            expr(f"array({covariances}) AS covariances"),
        )
        .filter("samples > 1")
    )
    # Both halves are read from the upper triangle, so that the matrix is exactly symmetric.
    covariance = "matrix[least(i, j)].covariances[greatest(i, j)]"
    return (
        stats.selectExpr(
            "sort_array(collect_list(struct(i, deviation, covariances))) AS matrix"
        )
        .selectExpr("matrix", "explode(matrix.i) AS i")
        .selectExpr("matrix", "i", "explode(matrix.i) AS j")
        .selectExpr(
            "i + 1 AS feature_i",
            "j + 1 AS feature_j",
            f"IF(i = j, 1, try_divide({covariance}, matrix[i].deviation * matrix[j].deviation)) r",
        )
    )


def rank_sparse_features(samples: DataFrame, id_col: str) -> DataFrame:
    """Replace each sparse value with its rank within its feature, minus the rank of zero.

    Ties get their average rank. The shift preserves correlations and sparsity, so only non-zero
    entries are counted and joined. Their distinct values are sorted in slices, so no feature is
    processed by a single task. `id_col` identifies a sample.
    """
    pairs = inline(arrays_zip("indices", "feature_values")).alias("feature", "value")
    nonzero = samples.select(id_col, pairs).filter("value != 0")
    frequencies = store(
        nonzero.groupBy("feature", "value").agg(count("*").alias("ties"))
    )
    magnitude_window = SlicedWindow.over(
        frequencies.withColumn("sign", signum("value")),
        ["feature", "sign"],
        [F.abs("value")],
    )
    zero_counts = frequencies.groupBy("feature").agg(
        (samples.count() - F.sum("ties")).alias("zeros")
    )
    # Materialize the ranks so that Spark knows their size and can broadcast them if small.
    ranks = store(
        join_dimension(
            magnitude_window.with_sum_before("nearer", "ties").result(),
            zero_counts,
            "feature",
        ).selectExpr(
            "struct(feature, value) AS cell",
            "sign * (nearer + (zeros + ties) / 2) AS rank",
        )
    )
    ranked = join_dimension(
        nonzero.selectExpr(id_col, "struct(feature, value) AS cell"), ranks, "cell"
    )
    sample_ranks = ranked.groupBy(id_col).agg(
        expr("collect_list(struct(cell.feature, rank)) AS own")
    )
    sparse = samples.select("indices", "feature_values")
    all_zero = sparse.filter(forall("feature_values", lambda value: value == 0))
    return all_zero.union(sample_ranks.select("own.feature", "own.rank"))


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_dense_features(sparse_features_read(spark, data_dir))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the order features."""
    return compute_correlation_matrix(_read_vectors(spark, data_dir), NUM_FEATURES)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scale-invariant Spearman rank correlation matrix of the order features."""
    ranks = rank_sparse_features(
        store(sparse_features_read(spark, data_dir)), "line_id"
    )
    return compute_correlation_matrix(with_dense_features(ranks), NUM_FEATURES)


_CELLS_SQL = f"""
WITH samples AS MATERIALIZED ({PARSED_SAMPLES_SQL}),
cells AS (
    SELECT line_id, label, feature::INT AS feature,
           coalesce(feature_values[list_position(indices, feature)], 0) AS value
    FROM (SELECT *, unnest(range(1, 21)) AS feature FROM samples)
)"""

_CORRELATE_SQL = """
SELECT a.feature AS feature_i, b.feature AS feature_j,
       CASE WHEN a.feature = b.feature THEN 1
            WHEN min(a.x) = max(a.x) OR min(b.x) = max(b.x) THEN 'NaN'::DOUBLE
            ELSE corr(a.x, b.x) END AS r
FROM measured AS a JOIN measured AS b USING (line_id)
GROUP BY a.feature, b.feature HAVING count(*) > 1
"""

PEARSON_MATRIX_SQL = (
    f"{_CELLS_SQL}, measured AS (SELECT *, value AS x FROM cells) {_CORRELATE_SQL}"
)

SPEARMAN_MATRIX_SQL = f"""{_CELLS_SQL},
numbered AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) AS n FROM cells),
measured AS (SELECT *, avg(n) OVER (PARTITION BY feature, value) AS x FROM numbered)
{_CORRELATE_SQL}"""


def chi_square(vectors: DataFrame, feature_indices: Sequence[int]) -> DataFrame:
    """Run Pearson's chi-square test of independence from `label` on each given feature (1-based).

    Every distinct value is a category, with no limit on cardinality: the contingency table stays
    distributed, and its empty cells are accounted for without being materialized.
    """
    observed = (
        vectors.select("*", explode(lit(list(feature_indices))).alias("feature_index"))
        .groupBy("feature_index", expr("features[feature_index - 1] AS value"), "label")
        .agg(count("*").cast("double").alias("observed"))
    )
    value_total = F.sum("observed").over(Window.partitionBy("feature_index", "value"))
    first_label = F.min("label").over(Window.partitionBy("feature_index", "value"))
    label_stats = (
        observed.withColumns({"value_total": value_total, "first_label": first_label})
        .groupBy("feature_index", "label")
        .agg(
            expr("sum(observed) AS label_total"),
            expr("sum(observed * observed / value_total) AS concentration"),
            expr("count_if(label = first_label) AS new_values"),
        )
    )
    # Summed over all cells, (o - e)^2 / e equals n * (sum of o^2 / (row * column totals) - 1).
    results = label_stats.groupBy("feature_index").agg(
        expr(
            "sum(label_total) * greatest(sum(concentration / label_total) - 1, 0) AS statistic"
        ),
        expr(
            "CAST((sum(new_values) - 1) * (count(*) - 1) AS INT) AS degrees_of_freedom"
        ),
    )
    statistic = col("statistic")
    dof = col("degrees_of_freedom")
    p_value = F.round(_chi_square_p_value(statistic, dof), 6)
    return results.withColumns(
        {
            "statistic": when(dof > 0, statistic).otherwise(0.0),
            "p_value": when(dof > 0, p_value).otherwise(1.0),
        }
    )


def _chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the upper-tail probability using Apache Commons Math, which ships with Spark."""
    method = map(lit, ("org.apache.commons.math3.special.Gamma", "regularizedGammaQ"))
    return java_method(*method, dof / 2, statistic / 2).cast("double")


def chi_square_features(
    spark: SparkSession,
    data_dir: str,
    feature_indices: Sequence[int] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Test each categorical order feature for association with the order outcome."""
    return chi_square(_read_vectors(spark, data_dir), feature_indices)

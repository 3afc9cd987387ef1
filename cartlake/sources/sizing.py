"""Estimate task counts from input size."""

import math
from statistics import fmean

from pyspark.sql import DataFrame

from cartlake.sources.filesystem import get_file_size

_FILE_SAMPLE_SIZE = 32
_MAX_TASKS = 50_000


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for about `bytes_per_task` of input each, with at least one per core.

    When there are many input files, their total size is extrapolated from a sample. A DataFrame
    with no input files falls back to `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    estimated_bytes = len(files) * fmean(
        get_file_size(spark, uri) for uri in sampled_files
    )
    num_tasks = min(math.ceil(estimated_bytes / bytes_per_task), _MAX_TASKS)
    return max(num_tasks, spark.sparkContext.defaultParallelism)

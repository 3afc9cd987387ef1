"""Row count metrics for logging, collected during a write without an extra scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if


class RowCounter:
    """Collect row counts with an `Observation`. Run an action on `rows`, then read `counter[name]`.

    Retried stages are counted again, so do not use these counts for control flow.
    """

    def __init__(self, df: DataFrame, **conditions: Column) -> None:
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        self._observation = Observation()
        self.rows = df.observe(self._observation, count("*").alias("all"), *counts)

    def __getitem__(self, name: str) -> int:
        """Return the count for condition `name`, or the total for `all`; 0 if no rows were read."""
        try:
            return self._observation.get.get(name, 0)
        except Py4JJavaError:
            # Spark drops the observation when it optimizes away a join with an empty side.
            return 0

"""Read the tables of a training corpus.

documents   doc_id, text, and optionally lang, source and n_chars
labels      doc_id, toxic
benchmark   item_id, text
pages       page_id, url
embeddings  vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_OPTIONAL_COLUMNS = {
    "documents": {"lang": "STRING", "source": "STRING", "n_chars": "BIGINT"}
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` using its stored schema.

    Ids may therefore be strings, and vectors may hold doubles. Missing optional columns are added
    as nulls.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    existing_cols = {column.lower() for column in df.columns}
    optional_cols = _OPTIONAL_COLUMNS.get(name, {})
    missing_cols = [column for column in optional_cols if column not in existing_cols]
    return df.withColumns(
        {column: lit(None).cast(optional_cols[column]) for column in missing_cols}
    )

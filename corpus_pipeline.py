"""Build a training data mix from raw documents in five sequential stages.

Each stage takes a Spark session, the documents and the directory containing the other tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cartlake.llm.decontamination import find_contamination
from cartlake.llm.frames import materialize, quoted, unpack_row
from cartlake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from cartlake.llm.near_duplicates import drop_near_duplicates
from cartlake.llm.queries import SOURCE_WEIGHTS, TOXIC_SCORE
from cartlake.llm.substrings import remove_repeated_passages
from cartlake.llm.tables import read_table
from cartlake.llm.toxicity import fit_toxicity_model, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus. Null texts are kept."""
    training_tables = [
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    scored_docs = score_toxicity(
        _pack_row_struct(docs), fit_toxicity_model(*training_tables)
    )
    return scored_docs.filter(col("score") < TOXIC_SCORE).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that become empty as a result.

    `n_chars` is recomputed for modified texts. All other rows, including null texts, are unchanged.
    """
    packed_docs = _pack_row_struct(docs).withColumn(
        "row", col("row").dropFields("text")
    )
    deduped_docs = remove_repeated_passages(packed_docs)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    retained_docs = deduped_docs.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    return unpack_row(retained_docs, text=col("text"), n_chars=n_chars).select(
        *map(quoted, docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark. Null texts are kept."""
    contamination = find_contamination(
        _pack_row_struct(docs), read_table(spark, data_dir, "benchmark")
    )
    return contamination.filter("NOT contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; `epoch` indexes the repetitions.

    A null source is treated as its own group, and a null text counts as zero words.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and pack all columns into a `row` struct so operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))

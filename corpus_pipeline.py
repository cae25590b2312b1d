"""Pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the source directory. All stages except the last
preserve their input columns. See `kerbstone.llm` for how null, empty and duplicate values are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.decontamination import drop_contaminated, find_leaks
from kerbstone.llm.language_id import filter_by_language_score, train_language_model
from kerbstone.llm.line_dedup import strip_boilerplate
from kerbstone.llm.mixing import plan_mix, round_robin_weights
from kerbstone.llm.near_dedup import drop_near_duplicates
from kerbstone.llm.queries import SOURCE_WEIGHTS
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and keep documents written mostly in one known language.

    Null texts and texts with no letters are dropped. Unlabelled rows are allowed, but the result is empty if no row
    has a label.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute `n_chars` if present. No rows are dropped."""
    stripped_df = strip_boilerplate(docs, "source")
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table."""
    return drop_contaminated(
        docs,
        find_leaks(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"])),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix from non-blank documents, returning one row per draw with `epoch` and `mix_offset`."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table.

    Each stage's output is written as Parquet to the shared checkpoint directory, read back, and deleted once the
    next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"])
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        with previous_scratch:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs

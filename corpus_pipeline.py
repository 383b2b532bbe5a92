"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the
last preserve their input columns, whatever those are named. The first stage drops null and empty
texts, the second drops duplicate rows, and rows with a null ``doc_id`` sort last. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tallyhouse.llm import bpe
from tallyhouse.llm.core.blocks import rename_columns_by_position
from tallyhouse.llm.corpus import read_benchmark, read_documents
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.quality import filter_quality
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.sources.scratch import temporary_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars``, and drop documents that become empty."""
    renamed_df = rename_columns_by_position(docs, "doc_id", "text", "n_chars")
    has_removals = size("removed") > 0
    deduped_df = remove_repeated_passages(renamed_df).where(
        ~has_removals | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(has_removals, length).otherwise(col("n_chars"))
        )
    return deduped_df.drop("removed").toDF(*docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in the corpus directory."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each document."""
    encoded_df = bpe.encode(docs, bpe.load_ranks())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is written to shared storage as Parquet, and its intermediate tables are
    deleted.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_steps(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs

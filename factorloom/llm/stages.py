"""Pipeline stages that transform a raw corpus into packed training sequences.

Each stage takes ``(spark, documents, data_dir)``, where ``data_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.decontamination import find_leaks
from factorloom.llm.filtering import exclude_documents
from factorloom.llm.jaccard import drop_near_duplicates
from factorloom.llm.line_dedup import dedup_lines
from factorloom.llm.memory import release_free_memory
from factorloom.llm.packing import split_into_pieces, pack_pieces
from factorloom.llm.tokenizing import TokenizerFile
from factorloom.llm.toxicity import score_toxicity, train_toxicity
from factorloom.session import make_scratch_path, scratch_scope

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each output as Parquet for the next stage."""
    documents = read_table(spark, data_dir, "documents")
    for stage in stages:
        output_path = make_scratch_path(spark, "stage")
        with scratch_scope():
            stage(spark, documents, data_dir).write.parquet(output_path)
        documents = spark.read.parquet(output_path)
    return documents


def _with_memory_release(stage: Stage) -> Stage:
    """Wrap a stage to first release unused memory from earlier stages, since each stage plans dozens of jobs."""

    @wraps(stage)
    def wrapper(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
        release_free_memory(spark)
        return stage(spark, documents, data_dir)

    return wrapper


@_with_memory_release
def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop all rows whose ``doc_id`` is classified as toxic."""
    model = train_toxicity(documents, read_table(spark, data_dir, "labels"))
    return exclude_documents(
        documents, score_toxicity(documents, model).filter("toxic")
    )


@_with_memory_release
def remove_repeated_lines(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop lines that appear in ten or more documents, and any documents left blank as a result.

    ``n_chars``, if present, is recomputed from the new text. Rows with no dropped lines are unchanged.
    """
    # Pack the other columns into a struct to avoid name collisions with the columns that dedup_lines adds.
    nested_df = documents.select(
        "doc_id", "text", F.struct("*").withField("text", F.isnull("text")).alias("row")
    )
    deduped_df = dedup_lines(nested_df).filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.when(~F.col("row.text"), F.col("text")))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


@_with_memory_release
def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each cluster of exact and near duplicates."""
    return drop_near_duplicates(documents)


@_with_memory_release
def remove_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with any other rows that share their ``doc_id``."""
    return exclude_documents(
        documents, find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    )


@_with_memory_release
def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize the documents and return the sequence and offset assigned to each piece."""
    pieces_df = split_into_pieces(
        documents, TokenizerFile.read(PACKING_TOKENIZER), SEQUENCE_LENGTH
    )
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_LENGTH)

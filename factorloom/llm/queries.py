"""Corpus operators exposed as ``(spark, data_dir)`` queries with production settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet`` and is never modified. Texts and token ids are reported as digests to keep
results small and easy to compare between runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.decontamination import find_leaks, flag_contaminated
from factorloom.llm.jaccard import similarity_components
from factorloom.llm.line_dedup import dedup_lines
from factorloom.llm.neighbours import build_index, search
from factorloom.llm.pii import find_personal_data, train_tagger
from factorloom.llm.pii.patterns import PII_KINDS
from factorloom.llm.stages import pack_sequences, read_table
from factorloom.llm.token_counts import open_count_cache, count_tokens
from factorloom.llm.tokenizing import TokenizerFile
from factorloom.llm.toxicity import score_toxicity, train_toxicity
from factorloom.llm.warc import resolve_revisits, write_archive
from factorloom.session import make_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
# WARC records require a capture timestamp, but the pages table has none.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII match counts by kind, a digest of those matches, and all detected spans."""
    documents = read_table(spark, data_dir, "documents")
    pii_df = find_personal_data(documents, train_tagger(documents))
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return pii_df.selectExpr(
        "*", "filter(spans, span -> NOT span.learned) AS strict"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(strict, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({spans_template.format('strict')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
        "CAST(size(spans) AS long) AS n_spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count in the near-duplicate graph."""
    return similarity_components(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on 75% of the labels and holding out the rest for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    offending = F.expr(
        "array_join(transform(offending, sentence -> sentence.start || ':' || sentence.end), ',')"
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out,
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        offending.alias("offending"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, fetch each URL through the index, and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(
        pages, make_scratch_path(spark, "archive"), UNKNOWN_CAPTURE_TIME
    )
    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records_df = (
        archive.fetch(archive.captures_of(pages))
        .withColumns(metrics)
        .drop("payload", "url", "captured_at")
    )
    return resolve_revisits(records_df, *metrics).select(
        "page_id", *metrics, "record_type", "refers_to"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_sequences(spark, read_table(spark, data_dir, "documents"), data_dir)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate the closest match in each."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    deduped_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens using a fresh cache, and flag those over the context limit."""
    cache = open_count_cache(spark, make_scratch_path(spark, "token-counts"))
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(COUNTING_TOKENIZER),
        cache,
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the held-out fold. Rows with a null ``doc_id`` are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )

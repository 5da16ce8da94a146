"""Pipeline from a raw corpus to packed training sequences: four cleaning stages, then sequence packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("toxicity", stages.remove_toxic),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, passing each stage's full output to the next."""
    return stages.run_stages(spark, (stage for _, stage in STAGES), sf_dir)

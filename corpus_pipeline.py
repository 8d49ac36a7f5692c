"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then mix sources.

Each stage takes a session, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve the input columns, including any extra ones. Null and empty texts pass
every filter and contribute nothing to the mix. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.llm.decontamination import find_contamination
from moundwork.llm.frames import (
    prepare_for_arrow_udf,
    deduplicate_by_id,
    exclude_documents,
)
from moundwork.llm.line_dedup import deduplicate_lines
from moundwork.llm.mixing import mix_sources, attach_segment_text
from moundwork.llm.near_dedup import SimilarityConfig, find_near_duplicates
from moundwork.llm.queries import TOXICITY_THRESHOLD, rotating_weights, training_labels
from moundwork.llm.toxicity.classifier import train_toxicity_model
from moundwork.session import build_session
from moundwork.sources.scratch import release, release_shuffles, temporary_tables
from moundwork.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows below the toxicity threshold. Rows are scored independently, even with duplicate or null ids."""
    model = train_toxicity_model(docs, training_labels(spark, sf_dir, "toxic"))
    return prepare_for_arrow_udf(docs).filter(model.score() < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that become blank as a result.

    From this stage on, rows with a null id are dropped and duplicate ids resolve to the row with the maximum text.
    """
    has_removed_lines = F.col("n_removed") > 0
    deduplicated = deduplicate_lines(docs).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
            F.col("original.n_chars")
        )
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id in each cluster."""
    docs = deduplicate_by_id(docs)
    clusters = find_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))
    return exclude_documents(docs, clusters.filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    docs = deduplicate_by_id(docs)
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: text segments with their doc_id, by shard and in training order."""
    docs = deduplicate_by_id(docs)
    return attach_segment_text(docs, mix_sources(docs, rotating_weights).pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is materialised as Parquet and deleted once consumed."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables() as materialise:
            stage_input, docs = docs, materialise(stage(spark, docs, sf_dir))
        release(stage_input)
        release_shuffles(spark)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the mix, with one subfolder per shard",
    )
    args = parser.parse_args()
    pieces = (
        run(build_session(), args.data)
        .repartition("shard")
        .sortWithinPartitions("shard", "position", "offset")
    )
    pieces.write.partitionBy("shard").parquet(args.output)

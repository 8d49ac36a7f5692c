"""Predefined corpus queries over a directory containing the documents, labels, benchmark and embeddings tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.llm.decontamination import find_contamination
from moundwork.llm.embedding_dedup import deduplicate_embeddings
from moundwork.llm.frames import prepare_for_arrow_udf
from moundwork.llm.licenses.scan import scan_licenses
from moundwork.llm.line_dedup import deduplicate_lines
from moundwork.llm.mixing import Source, mix_sources
from moundwork.llm.near_dedup import SimilarityConfig, find_near_duplicates
from moundwork.llm.quality import document_statistics, train_quality_model
from moundwork.llm.secret_scan import BASE_RULES, KINDS, scan_secrets
from moundwork.llm.substring_dedup import remove_repeated_substrings
from moundwork.llm.toxicity.classifier import train_toxicity_model
from moundwork.operators.frames import alias_columns
from moundwork.sources.scratch import materialise
from moundwork.sources.tables import read_table, read_tables

# Both thresholds favour rejection: keeping a toxic or low-quality document costs more than dropping a good one.
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def is_held_out() -> Column:
    """Return whether a row belongs to the held-out test split (25% of documents)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Return (doc_id, label) from one column of the labels table, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + i % 3 for i in range(len(sources))]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _predict_labels(
        prepare_for_arrow_udf(docs), model.score(), TOXICITY_THRESHOLD
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts, using doc_id as repository and source as owner."""
    docs = read_table(spark, data_dir, "documents")
    findings = scan_secrets(docs, repository="doc_id", owner="source").filter(
        "reported"
    )
    finding = F.struct(
        "start", F.array_position(F.lit(KINDS), F.col("kind")), "kind", "end", "verdict"
    )
    findings_by_doc = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(finding)).alias("found")
    )

    all_spans = F.coalesce("found", F.array())
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(all_spans, lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    columns = alias_columns(
        **{
            f"n_{kind}": F.size(filter_spans("kind", kind)).cast("long")
            for kind in base_kinds
        },
        base_sha256=F.sha2(format_spans(filter_spans("kind", *base_kinds)), 256),
        spans=format_spans(all_spans),
        **{
            f"n_{verdict}": F.size(filter_spans("verdict", verdict)).cast("long")
            for verdict in ("live", "shared", "example")
        },
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(findings_by_doc, "doc_id", "left")
        .select("doc_id", *columns)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen three-line windows removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it is accepted."""
    statistics = materialise(
        document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = train_quality_model(statistics, training_labels(spark, data_dir, "quality"))
    return _predict_labels(statistics, model.score(), QUALITY_THRESHOLD)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=400
    )
    columns = alias_columns(
        n_spans=F.size("removed").cast("long"), kept_sha256=F.sha2("kept", 256)
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item ids."""
    contamination = find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    columns = alias_columns(
        n_items=F.size("item_ids").cast("long"), items_sha256=F.sha2(item_ids, 256)
    )
    return contamination.select("doc_id", "n_words", "n_hit", *columns, "contaminated")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, the one with the highest coverage, and its notices as license:start:end."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    best_match = F.array_max(
        F.transform("notices", lambda notice: F.struct(notice.coverage, notice.license))
    )
    spans = F.transform(
        "notices",
        lambda notice: F.concat_ws(":", notice.license, notice.start, notice.end),
    )
    columns = alias_columns(
        n_notices=F.size("notices").cast("long"),
        licenses=F.array_join("licenses", ","),
        best_license=best_match["license"],
        coverage=F.coalesce(best_match["coverage"], F.lit(0.0)),
        spans=F.array_join(spans, ","),
    )
    return scanned.select("doc_id", *columns)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return deduplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 80% over four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix with rotating weights and at most three repeats."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"),
        rotating_weights,
        share=1.0,
        most_repeats=3,
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


QUERIES = (
    toxicity_scores,
    secret_spans,
    deduplicated_lines,
    quality_scores,
    repeated_substrings,
    benchmark_contamination,
    license_notices,
    embedding_duplicates,
    near_duplicate_documents,
    source_mix,
)


def _predict_labels(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select("doc_id", *alias_columns(held_out=is_held_out(), score=score))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

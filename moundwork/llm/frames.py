"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwork.llm.arrays import chunk_slices
from moundwork.llm.words import CHUNK_BYTES, byte_sizes
from moundwork.operators.frames import compute_once, repartition_if_small
from moundwork.operators.joins import broadcast_if_small
from moundwork.sources.scratch import materialise

log = logging.getLogger(__name__)

ARROW_BATCH_BYTES = 2**22

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_RESOLUTION = 2**52


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `content` for each key.

    Ties are broken by the greatest values in the other columns. If keys are already unique, only the keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return df
    packed = df.select(F.struct("*").alias("row"))
    order_columns = [
        content,
        *(name for name, dtype in df.dtypes if name != content and "map<" not in dtype),
    ]
    max_row = F.max_by("row", F.struct(*(F.col("row")[name] for name in order_columns)))
    return materialise(
        packed.groupBy(F.col("row")[key]).agg(max_row.alias("row")).select("row.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per document."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per document labelled 0 or 1. Conflicting labels resolve to 1."""
    valid = labels.select("doc_id", F.col("label").cast("double")).filter(
        F.col("label").isin(0.0, 1.0)
    )
    return (
        valid.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def prepare_for_arrow_udf(df: DataFrame) -> DataFrame:
    """Repartition `df` if needed to use all cores, and cap Arrow batches at a few megabytes.

    Both the JVM and Python hold several copies of an Arrow batch off-heap. By default a batch of texts is tens of
    megabytes, so the session's limit is lowered if it exceeds `ARROW_BATCH_BYTES`.
    """
    spark = df.sparkSession
    limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_ARROW_BATCH_CONFIG_KEY)
    )
    if limit > ARROW_BATCH_BYTES:
        log.warning(
            "Lowering %s to %d to bound the memory of text steps.",
            _ARROW_BATCH_CONFIG_KEY,
            ARROW_BATCH_BYTES,
        )
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return repartition_if_small(df)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to texts in chunks. `func` must return one value per text."""

    def apply_in_chunks(texts):
        return pa.concat_arrays(
            [
                func(texts[chunk])
                for chunk in chunk_slices(byte_sizes(texts), CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def join_metadata(
    texts: DataFrame, metadata: DataFrame, how: str, on: str | list[str] = "doc_id"
) -> DataFrame:
    """Join texts to their much smaller metadata rows, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(metadata.hint("shuffle_hash"), on, how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on doc_id. A small set of ids is broadcast to avoid shuffling the texts."""
    ids = excluded.select(F.col("doc_id").alias("unwanted"))
    return docs.join(
        broadcast_if_small(ids, ids.count()),
        F.col("doc_id") == ids["unwanted"],
        "left_anti",
    )


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows with the lowest hashes of `key`. The result is independent of partitioning."""
    unit_hash = (
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_SAMPLE_RESOLUTION))
        / _SAMPLE_RESOLUTION
    )
    # Without the filter, every partition would send its own `size` rows to the task that applies the limit.
    return (
        df.filter(unit_hash < (2 * size + 100) / max(df.count(), 1))
        .orderBy(unit_hash, key)
        .limit(size)
    )


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each doc_id's half-open (start, end) intervals into a sorted `spans` array, and compute any `aggregates`.

    Overlapping and adjacent spans are merged. With starts and ends sorted independently, there is a gap wherever a
    start exceeds the previous end.
    """
    endpoints = (F.collect_list(name).alias(name) for name in ("start", "end"))
    grouped = spans.groupBy("doc_id").agg(*endpoints, *aggregates)
    ordered = compute_once(
        grouped, starts=F.sort_array("start"), ends=F.sort_array("end")
    )
    span_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    merged = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return ordered.withColumn("spans", merged).drop("start", "end", "starts", "ends")


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )

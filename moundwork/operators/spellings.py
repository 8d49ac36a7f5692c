"""Fuzzy matching: find all string pairs within a small edit distance using equi-joins instead of a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwork.functions.arrays import bind
from moundwork.operators import joins
from moundwork.operators.frames import repartition_if_small
from moundwork.sources.scratch import materialise

# The number of deletion variants is quadratic in string length, so longer strings use letter-group signatures.
_SHORT_TEXT_MAX_LENGTH = 32
_LETTER_GROUPS = 10
_CHUNK_SIZE = 32


def fuzzy_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return all (left_text, right_text, distance) rows with a Levenshtein distance of at most `max_edits`.

    Both inputs hold distinct values in a `text` column and are read several times; `left` should be the smaller.
    Strings within this distance always share a blocking signature, so only pairs that share one are compared.
    """
    if not 0 <= 2 * max_edits < _LETTER_GROUPS:
        raise ValueError(
            f"max_edits must be between 0 and {(_LETTER_GROUPS - 1) // 2}, not {max_edits}."
        )

    def with_hash_key(texts: DataFrame, side: str) -> DataFrame:
        return texts.select(
            F.xxhash64("text").alias(f"{side}_key"), F.col("text").alias(f"{side}_text")
        )

    left_signatures = materialise(
        _blocking_signatures(left, max_edits).toDF("left_key", "signature")
    )
    right_signatures = _blocking_signatures(
        repartition_if_small(right), max_edits
    ).toDF("right_key", "signature")
    if left_signatures.count() <= joins.MAX_BROADCAST_ROWS:
        signature_matches = right_signatures.join(
            F.broadcast(left_signatures), "signature"
        )
    else:
        # One- or two-letter deletion variants of short strings become hot keys, which this join salts.
        signature_matches = joins.left_join(
            left_signatures, materialise(right_signatures), on=["signature"]
        ).dropna()
    candidates = signature_matches.select("left_key", "right_key").distinct()
    pairs = candidates.join(with_hash_key(left, "left"), "left_key").join(
        with_hash_key(right, "right"), "right_key"
    )
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein("left_text", "right_text", max_edits)
    )
    return scored_pairs.filter(F.col("distance") >= 0).select(
        "left_text", "right_text", "distance"
    )


def _blocking_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate (key, signature) rows for blocking, up to several hundred per string.

    Strings just above the short-text limit get both signature types, since their matches may use either.
    """
    keyed = texts.select(F.xxhash64("text").alias("key"), "text")
    short_signatures = _deletion_signatures(
        keyed.filter(F.length("text") <= _SHORT_TEXT_MAX_LENGTH + max_edits), max_edits
    )
    return short_signatures.union(
        _letter_signatures(
            keyed.filter(F.length("text") > _SHORT_TEXT_MAX_LENGTH), max_edits
        )
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant with up to `max_edits` characters deleted. Deleting past the end of the string is a no-op."""
    variants = texts.withColumn("position", F.lit(1))
    for _ in range(max_edits):
        variants = variants.withColumn(
            "position", F.explode(F.sequence("position", F.length("text") + 1))
        )
        variants = variants.withColumn(
            "text", F.overlay("text", F.lit(""), "position", 1)
        )
    return variants.select("key", F.xxhash64("text").alias("signature"))


def _letter_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash each string once per combination of `2 * max_edits` letter groups, with those groups removed.

    An edit involves at most two letters. Removing the groups of all letters involved makes the two strings
    equal, so they share at least one signature. Non-ASCII characters are always removed.
    """
    removal_patterns = [
        "[^"
        + "".join(
            f"\\x{code:02x}"
            for code in range(0x20, 0x7F)
            if code % _LETTER_GROUPS not in groups
        )
        + "]+"
        for groups in combinations(range(_LETTER_GROUPS), 2 * max_edits)
    ]

    # Each pattern is a literal, so Spark compiles it once. `bind` keeps the expressions out of codegen.
    def build_signatures(text: Column) -> Column:
        return F.array(
            *(
                F.xxhash64(F.lit(pattern), F.regexp_replace(text, pattern, ""))
                for pattern in removal_patterns
            )
        )

    return texts.select(
        "key", F.explode(bind(F.col("text"), build_signatures)).alias("signature")
    )


def one_edit_edges(texts: DataFrame, blocking_cols: Sequence[str]) -> DataFrame:
    """Return (node, hub) edges connecting all strings that are one edit apart and match on `blocking_cols`.

    `texts` has distinct rows of `node`, `text` and the blocking columns. A string matches the wildcard pattern
    'ab?c' if it is 'abc' or has any single character in the gap. Strings are one edit apart if and only if they
    share a pattern, so linking each to its pattern's minimum node connects them without enumerating all pairs.
    The number of strings per pattern is bounded by the alphabet size.
    """
    # Split patterns into chunks so the rest of a long string is hashed once per chunk rather than once per gap.
    chunks = texts.withColumn("filled", F.explode(F.lit([0, 1]))).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(_CHUNK_SIZE)))
    )
    width = F.col("filled") + (_CHUNK_SIZE - 1)
    prefix = F.left("text", "start")
    suffix = F.substr("text", F.col("start") + width + 1)
    # Identify each pattern by two independent hashes, 128 bits in total.
    hash_seeds = {"hash_1": 1, "hash_2": 2}
    hashed_chunks = chunks.select(
        "node",
        "filled",
        *(
            F.xxhash64(F.lit(seed), *blocking_cols, prefix, suffix).alias(name)
            for name, seed in hash_seeds.items()
        ),
        F.substr("text", F.col("start") + 1, width).alias("chunk"),
    ).filter(F.length("chunk") >= F.col("filled"))
    gaps = hashed_chunks.withColumn(
        "gap", F.explode(F.sequence(F.lit(1), F.length("chunk") - F.col("filled") + 1))
    )
    chunk_remainder = F.overlay("chunk", F.lit(""), "gap", "filled")
    patterns = gaps.select(
        "node",
        *(F.xxhash64(name, "gap", chunk_remainder).alias(name) for name in hash_seeds),
    )
    edges = patterns.select(
        "node", F.min("node").over(Window.partitionBy(*hash_seeds)).alias("hub")
    )
    return edges.filter(F.col("node") != F.col("hub"))

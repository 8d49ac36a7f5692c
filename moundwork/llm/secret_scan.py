"""Secret scanning that distinguishes leaked credentials from examples by how many owners have published them.

A key from a tutorial appears under many owners. A real key appears only under the owner who leaked it, possibly in
many of that owner's repositories.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.llm.frames import prepare_for_arrow_udf, deduplicate_by_id, make_text_udf
from moundwork.operators.frames import alias_columns
from moundwork.operators.joins import lookup_join
from moundwork.sources.scratch import materialise


class Rule(NamedTuple):
    """A regex rule valid in both RE2 and Python. The secret is the `value` group if present, else the whole match."""

    kind: str
    pattern: str
    shortest: int = 1


# Matches of these rules are always reported, even when they overlap.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Broader patterns. Matches must not overlap an earlier match, and are reported only if classified as shared or live.
EXTENDED_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]+)-----END [A-Z ]*KEY-----",
        32,
    ),
    Rule(
        "prefixed",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Rule("bearer", r"\b(?i:bearer) +(?P<value>[A-Za-z0-9._~+/=-]+)", 20),
    Rule("url_password", r"://[^\s:/@]+:(?P<value>[^\s/@]+)@", 6),
    Rule("random", r"[A-Za-z0-9+]{32,}={0,2}"),
)
KINDS = [rule.kind for rule in (*BASE_RULES, *EXTENDED_RULES)]

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|redacted|your|xxxx|12345678",
    re.IGNORECASE,
)
_MIN_ENTROPY_BITS = 2.5
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_sha256": pa.string(),
        "looks_live": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = "array<struct<kind: string, start: long, end: long, value_sha256: string, looks_live: boolean>>"


def scan_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    min_example_owners: int = 4,
    min_example_repositories: int = 25,
) -> DataFrame:
    """Return one row per candidate secret, classified by how widely its value occurs. Only value hashes are stored.

    The columns are doc_id, kind, start and end (the whole match, in code points, end exclusive), value_sha256,
    n_repositories and n_owners (over the whole corpus), reported, and the first verdict that applies:

    - 'example': has at least `min_example_owners` owners, or multiple owners and at least `min_example_repositories`
      repositories,
    - 'placeholder': fails `is_plausible_secret`,
    - 'shared': has a few owners, for example after a fork,
    - 'live': has a single owner.

    Matches of `BASE_RULES` are always reported, others only if shared or live. A null owner counts as one owner, and a
    null repository as one repository per owner. Null and empty texts have no candidates. Duplicate ids are resolved by
    keeping the greatest text; rows with a null id are dropped.
    """
    unique_docs = deduplicate_by_id(
        docs.select(
            "doc_id",
            "text",
            *alias_columns(repository=F.col(repository), owner=F.col(owner)),
        )
    )
    matches = make_text_udf(_find_candidates, _CANDIDATES_SCHEMA)(
        F.make_valid_utf8("text")
    )
    candidates = materialise(
        prepare_for_arrow_udf(unique_docs).select(
            "doc_id", "repository", "owner", F.inline(matches)
        )
    )

    # Each step partially aggregates before its shuffle, so very common values do not cause skew.
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("value_sha256", "owner").count()
    ownership = by_owner.groupBy("value_sha256").agg(
        *alias_columns(n_repositories=F.sum("count"), n_owners=F.count("*"))
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= min_example_owners)
            | ((n_owners > 1) & (n_repositories >= min_example_repositories)),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    is_reported = F.col("kind").isin([rule.kind for rule in BASE_RULES]) | verdict.isin(
        "shared", "live"
    )
    with_ownership = lookup_join(
        candidates.drop("repository", "owner"), ownership, ["value_sha256"]
    )
    return with_ownership.withColumns(
        {"verdict": verdict, "reported": is_reported}
    ).drop("looks_live")


def is_plausible_secret(value: str) -> bool:
    """Return whether a value has both letters and digits, sufficient Shannon entropy and no placeholder text."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    has_letters_and_digits = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return (
        has_letters_and_digits
        and entropy >= _MIN_ENTROPY_BITS
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Find candidate secrets. RE2 is a fast prefilter, so Python only extracts spans from the few texts that match."""
    rules_by_text: dict[int, list[Rule]] = {}
    for rule in (*BASE_RULES, *EXTENDED_RULES):
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            rules_by_text.setdefault(text_idx, []).append(rule)
    candidates: list[list[tuple] | None] = [None] * len(texts)
    for text_idx, rules in rules_by_text.items():
        candidates[text_idx] = list(_scan_text(texts[text_idx].as_py(), rules))
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _scan_text(text: str, rules: Sequence[Rule]) -> Iterator[tuple]:
    matched_mask = bytearray(len(text))
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value, (start, end) = match.groupdict().get("value", match[0]), match.span()
            if len(value) >= rule.shortest and (
                rule in BASE_RULES or not any(matched_mask[start:end])
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                yield rule.kind, start, end, hashlib.sha256(
                    value.encode()
                ).hexdigest(), is_plausible_secret(value)

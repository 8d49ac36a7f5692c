"""Normalise player names into cross-source join keys and derive ids from them."""

from __future__ import annotations

import json
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundwork.functions.arrays import bind

ID_RANGE = 1_000_000

# ASCII replacements for accented letters that sources deliver as literal UTF-8 byte escapes.
ESCAPED_LETTERS = {
    r"\xc3\xa1": "a",
    r"\xc3\xa9": "e",
    r"\xc3\xad": "i",
    r"\xc3\xb3": "o",
    r"\xc3\xba": "u",
    r"\xc3\xb1": "n",
    r"\xc3\xa7": "c",
}

# Printable ASCII words without backslashes, separated by single spaces.
_CLEAN_NAME_PATTERN = r"\A[!-\[\]-~]++(?: [!-\[\]-~]++)*+\z"
_ASCII_SEGMENT_PATTERN = r"[\x00-\x7F]+|[^\x00-\x7F]"
_ASCII_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20]+"
_FIRST_IDEOGRAPHIC_PLANE = 0x20000
_ASCII_MAP_BUCKETS = 256


def _fold_to_ascii(character: str) -> str:
    return unicodedata.normalize("NFKD", character).encode("ascii", "ignore").decode()


@cache
def _build_ascii_map_json() -> str:
    """Build the ASCII folding table as JSON, bucketed into small maps because Spark map lookups are linear."""
    buckets = [{} for _ in range(_ASCII_MAP_BUCKETS)]
    for code in range(0x80, _FIRST_IDEOGRAPHIC_PLANE):
        if replacement := _fold_to_ascii(chr(code)):
            buckets[code % _ASCII_MAP_BUCKETS][chr(code)] = replacement
    return json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))


def to_ascii(text: Column) -> Column:
    """Apply Unicode NFKD normalisation and remove all non-ASCII characters.

    Combining marks are all removed, so the result can be looked up character by character in the JVM.
    """

    def fold_run(run: Column, buckets: Column) -> Column:
        code = F.ascii(run)
        return F.when(code < 0x80, run).otherwise(
            F.try_element_at(F.get(buckets, code % _ASCII_MAP_BUCKETS), run)
        )

    runs = F.regexp_extract_all(text, F.lit(_ASCII_SEGMENT_PATTERN), 0)
    ascii_maps = F.from_json(
        F.lit(_build_ascii_map_json()), "array<map<string,string>>"
    )
    return bind(
        ascii_maps,
        lambda buckets: F.array_join(
            F.transform(runs, lambda run: fold_run(run, buckets)), ""
        ),
    )


def clean_name(name: Column | str) -> Column:
    """Replace known byte escapes, fold the name to ASCII and normalise whitespace. Null becomes ''."""
    text = F.coalesce(
        (F.col(name) if isinstance(name, str) else name).cast("string"), F.lit("")
    )
    unescaped = text
    for escape, letter in ESCAPED_LETTERS.items():
        unescaped = F.replace(unescaped, F.lit(escape), F.lit(letter))
    cleaned = F.trim(
        F.regexp_replace(to_ascii(unescaped), _ASCII_WHITESPACE_PATTERN, " ")
    )
    return F.when(text.rlike(_CLEAN_NAME_PATTERN), text).otherwise(cleaned)


def name_id(name: Column) -> Column:
    """Hash a name to a deterministic id of up to six digits. Collisions are possible."""
    return F.conv(F.substring(F.md5(name), 1, 15), 16, 10).cast("bigint") % ID_RANGE


def placeholder_name(pitcher_id: Column) -> Column:
    """Return a fallback name for a pitcher known only by id."""
    return F.concat(F.lit("Pitcher_"), pitcher_id.cast("string"))

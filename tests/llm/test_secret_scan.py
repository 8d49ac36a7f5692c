"""All credentials in this file are fake test data."""

import re

from pyspark.sql import functions as F

from moundwork.llm import queries
from moundwork.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents_df,
    sha256,
    read_document_texts,
)
from tests.support import assert_rows_equal

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def make_fake_token(seed):
    return "ghp_" + sha256(seed).upper()[:20]


def reference_base_columns(doc_id, text):
    text = text or ""
    matches = {
        "assign": [
            match
            for match in re.finditer(
                SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII
            )
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    return (
        doc_id,
        *map(len, matches.values()),
        sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
    )


def test_query_preserves_base_spans_and_adds_live_candidates(spark, tmp_path):
    hex_secret = sha256("digits")[:32]
    texts = [
        f"😀é API_Key' : \"{hex_secret}\" {make_fake_token('a')} db://me:h7Kp2xQ9@host",
        f"token=token: abcdefghij toKen=abcdefghij ſecret=abcdefghij secret=1234567 {hex_secret[:31]}".replace(
            "K", "K"
        ),
        "AKIA12345678901 AKIAAKIA12345678 passwd\t= abcdefghij",
        None,
    ]
    documents(spark, texts).withColumn("source", F.lit("one")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert_rows_equal(
        [row[:5] for row in rows],
        [reference_base_columns(*row) for row in enumerate(texts)],
    )
    expected = [
        "assign:3:47,hex:15:47,prefixed:49:73,url_password:76:91",
        "",
        "access:16:32",
        "",
    ]
    assert [row.spans for row in rows] == expected


def test_handles_edge_cases_and_empty_input(spark):
    trailing_secret_df = documents(spark, {9: f"{LONG_TEXT} secret=k8Jq2mZ7"})
    result_df = scan_secrets(
        make_edge_case_documents_df(spark)
        .union(trailing_secret_df)
        .union(trailing_secret_df),
        repository="count",
        owner="kind",
    )
    assert_rows_equal(
        result_df.select("doc_id", "start", "verdict"),
        [(9, len(LONG_TEXT) + 1, "live")],
    )
    assert_rows_equal(
        scan_secrets(documents(spark, []), repository="count", owner="kind"), []
    )


def test_query_matches_reference(spark, data_dir):
    result_df = queries.secret_spans(spark, data_dir).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert_rows_equal(
        result_df,
        [reference_base_columns(*row) for row in read_document_texts(data_dir).items()],
    )

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from moundwork.llm import queries
from moundwork.llm.__main__ import main
from moundwork.llm.licenses.alignment import align, longest_increasing_subsequence
from moundwork.llm.licenses.scan import scan_licenses
from moundwork.llm.licenses.templates import TEMPLATES
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
    read_document_texts,
)
from tests.support import assert_rows_equal

LICENSE_NOTICES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=9, unique=True))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(subseq)
        for size in range(10)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    assert actual in increasing and len(actual) == len(increasing[-1])


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignments_pair_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[left] == template[right] for left, right in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in zip(pairs, pairs[1:])
    )
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    pairs = align("x the cat y the dog the".split(), "the cat the dog z the".split())
    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 5)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(1, 50)}\n{template.text.upper()}\n{generate_text(2, 50)}"
        for template in TEMPLATES
    ]
    result_df = scan_licenses(documents(spark, texts)).select(
        "doc_id", "licenses", "notices.coverage"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, [template.license], [1.0])
            for doc_id, template in enumerate(TEMPLATES)
        ],
    )


def test_edits_reduce_coverage_and_scattered_words_do_not_match(spark):
    license_text = TEMPLATES[0].text
    non_matches = [
        replace_random_words(license_text, 1, 30),
        f" {generate_text(3, 5)} ".join(license_text.split()),
        " ".join(license_text.split()[::-1]),
    ]
    non_matches += ["under the Apache License, Version 1.0", "under the", "MIT License"]
    texts = [
        replace_random_words(license_text, 1, 6),
        "😀é under the MIT license; under the MIT license",
        *non_matches,
    ]
    edited_notices, repeated_notices, *other_notices = (
        row.notices for row in sorted(scan_licenses(documents(spark, texts)).collect())
    )
    assert [notice.license for notice in edited_notices] == [
        "MIT"
    ] and 0.9 < edited_notices[0].coverage < 0.95
    assert repeated_notices == [("MIT", 1.0, 3, 24), ("MIT", 1.0, 26, 47)]
    assert not any(other_notices)


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents_df(spark).union(
        documents(spark, {9: f"{LONG_TEXT} All rights reserved"})
    )
    rows = scan_licenses(docs_df).select("doc_id", "licenses").collect()
    assert len(rows) == docs_df.count() and [
        row for row in rows if row.licenses != []
    ] == [(9, ["All-Rights-Reserved"])]
    assert_rows_equal(scan_licenses(documents(spark, [])), [])


def test_query_finds_all_verbatim_notices(spark, data_dir):
    rows = queries.license_notices(spark, data_dir).collect()
    texts = read_document_texts(data_dir)
    detected = {
        (row.doc_id, name) for row in rows for name in row.licenses.split(",") if name
    }
    verbatim = {
        (doc_id, name)
        for doc_id in texts
        for name, notice in LICENSE_NOTICES.items()
        if notice in (texts[doc_id] or "")
    }
    assert (
        len(rows) == len(texts)
        and verbatim <= detected
        and len(detected) <= 1.25 * len(verbatim)
    )


def test_cli_writes_query_output(spark, small_data, tmp_path):
    main(
        ["license_notices", "--data", small_data, "--output", str(tmp_path / "notices")]
    )
    assert spark.read.parquet(str(tmp_path / "notices")).count() == len(
        read_document_texts(small_data)
    )

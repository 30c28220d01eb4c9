"""Licence detection on notices, near misses and edge-case rows."""

import random
import re

import pytest

from driftmill.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from driftmill.llm.licences import WORD_PATTERN, find_licences
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose

CASES = {
    "Released under the MIT License.": {"mit"},
    "LICENSED UNDER THE APACHE-LICENSE,\nVERSION 2.0": {"apache", "apache-2.0"},
    "licensed to you under the GNU General Public License version 3": {
        "gpl",
        "gpl-3.0",
    },
    "licensed under the GNU Lesser General Public License, version 3": {"lgpl-3.0"},
    "CC BY-NC-SA 4.0": {"cc-by", "cc-by-nc-sa-4.0"},
    "Permission is hereby granted, free of charge, to any natural person obtaining one copy of "
    "this software and the associated documentation files": {"mit"},
    "Permission is hereby denied, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": set(),
    "Apache License, Version 1.1": {"apache"},
    "not all seats are reserved, rights or no rights": set(),
    "Er kam mit einer license, smit license, mit licenses, ccé by": set(),
    "license apache": set(),
}


def matches(spark, texts, **options):
    result_df = find_licences(documents(spark, enumerate(texts)), **options)
    return [row.matches for row in sorted(result_df.collect())]


def extract_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def test_notices_require_key_phrases_but_tolerate_other_edits(spark):
    assert [
        {x.label for x in doc_matches} for doc_matches in matches(spark, CASES)
    ] == list(CASES.values())


def test_detects_every_notice_at_end_of_long_text(spark):
    texts = [f"{prose(0, 5000)} {notice.text}" for notice in NOTICES]
    for notice, doc_matches in zip(NOTICES, matches(spark, texts)):
        assert (notice.label, False, 5000, 1.0) in doc_matches


def test_base_phrase_positions_match_brute_force(spark):
    fragments = "gnu General public LICENSE apache cc by mit".split() + [
        "GNU general public"
    ]
    random_texts = [
        ",".join(random.Random(n).choices(fragments, k=n)) for n in [*range(40), 20_000]
    ]
    rows = [*enumerate(random_texts), *EDGE_CASE_ROWS]
    expected = []
    phrases = [(phrase.label, extract_words(phrase.text)) for phrase in BASE_PHRASES]
    for doc_id, text in rows:
        words = extract_words(text)
        occurrences = [
            (label, start)
            for start in range(len(words))
            for label, phrase in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        expected.append((doc_id, len(words), sorted(occurrences)))
    actual = [
        (
            row.doc_id,
            row.n_words,
            sorted((x.label, x.start) for x in row.matches if x.is_base),
        )
        for row in find_licences(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_supports_custom_templates(spark):
    custom_templates = [
        Template("house", "for use within the house only", ("house only",))
    ]
    assert matches(
        spark, ["For use within the house only."], templates=custom_templates
    ) == [[("house", False, 0, 1.0)]]
    with pytest.raises(ValueError, match="too few words"):
        matches(spark, [], templates=[Template("none", "...")])


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    result_df = find_licences(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1

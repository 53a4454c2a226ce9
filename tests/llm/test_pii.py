"""Test rule-based PII spans against reference regexes, and the span model on held-out texts.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_column,
    create_documents_df,
    load_generated_rows,
    collect_sorted_rows,
)
from tests.support import get_physical_plan, get_scale_dir
from tillflow.llm.pii import CERTAIN_KINDS, fit_span_model, redact_personal_data
from tillflow.llm.pii.boosting import fit_calibration, fit_trees
from tillflow.llm.pii.examples import generate_synthetic_examples
from tillflow.llm.pii.patterns import find_candidate_spans, find_candidate_lines
from tillflow.llm.pii.redaction import default_model
from tillflow.llm.queries import run_personal_data


def passes_luhn(digits):
    return (
        sum(digits[-1::-2] + [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]])
        % 10
        == 0
    )


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    " ",
    "\n",
    *"a @ b.c _ . - +1 0 1.2. 255 256 41111111 11111111 ( 😀".split(),
]


def find_reference_spans(text):
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert [
        span[:3]
        for span in default_model().find([text])[0]
        if span.kind in CERTAIN_KINDS
    ] == find_reference_spans(text)


def assert_prefilter_keeps_all_candidates(text):
    prefiltered_spans = [
        span
        for line in find_candidate_lines(text)
        for span in find_candidate_spans(text, *line)
    ]
    assert sorted(prefiltered_spans) == sorted(find_candidate_spans(text, 0, len(text)))


def test_prefilter_keeps_all_candidates_for_every_format():
    for text, _ in generate_synthetic_examples(3000, seed=2):
        assert_prefilter_keeps_all_candidates(f"plain words\n{text}\nplain words")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " at ", " dot ", "[at]", "example.org", ":", "="]),
        max_size=30,
    )
)
def test_prefilter_keeps_all_candidates_for_arbitrary_text(fragments):
    assert_prefilter_keeps_all_candidates("".join(fragments))


def test_detects_spelled_out_email_in_plain_text():
    email_spans, non_pii_spans = default_model().find(
        ["contact john at example.com", "the page is at example.com"]
    )
    assert [span[:3] for span in email_spans] == [
        ("spelled_email", 8, 27)
    ] and non_pii_spans == []


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0.5) != (features[:, 1] > 0.3), 0.9, 0.2
    )
    labels = (rng.random(len(features)) < true_probabilities).astype(float)
    margins = sum(
        tree.predict(features)
        for tree in fit_trees(features[:3000], labels[:3000], count=15, depth=3)
    )
    scores = np.interp(
        margins[6000:], *fit_calibration(margins[3000:6000], labels[3000:6000])
    )
    assert np.abs(scores - true_probabilities[6000:]).mean() < 0.06


def test_held_out_precision_and_recall():
    texts, labels = zip(*generate_synthetic_examples(3000, seed=1), strict=True)
    outcomes = [
        (
            bool(true_spans),
            any(span.kind not in CERTAIN_KINDS for span in predicted_spans),
            bool(predicted_spans),
        )
        for true_spans, predicted_spans in zip(
            labels, default_model().find(texts), strict=True
        )
    ]
    assert np.mean([detected for has_pii, _, detected in outcomes if has_pii]) > 0.95
    assert (
        np.mean(
            [has_pii for has_pii, flagged_by_model, _ in outcomes if flagged_by_model]
        )
        > 0.95
    )


def test_context_disambiguates_pii_from_similar_values(spark):
    expected_redactions = {
        "😀 ann@example.org_bob@example.org": "😀 [EMAIL][EMAIL]",
        "from 192.0.2.7, +1 (202) 555-0143; 4111-1111-1111-1111.": "from [IP], [PHONE]; [CARD].",
        "x 192.0.2.7@example.org y": "x [EMAIL] y",
        "Please call 2025550143 today": "Please call [LOCAL_PHONE] today",
        "or try 202-555-0143": "or try [LOCAL_PHONE]",
        "ann.lee [at] example [dot] org": "[SPELLED_EMAIL]",
        "born on 12.03.1985 in Ulm": "born on [BIRTH_DATE] in Ulm",
        f'token = "{"0a1b2c3d4e" * 4}"': 'token = "[SECRET]"',
        "host 2001:db8::8a2e:370:7334 is down": "host [IPV6] is down",
    }
    non_pii_texts = [
        "Order 2025550143 shipped on 2021-03-04 at 12:30:45",
        f"commit {'0a1b2c3d4e' * 4} fixes version 1.2.3",
        "Note: about 1,234,567 people in 1990-1995, see https://example.org/a/2020/index.html",
        "the figure 4111111111111112 means nothing, nor does 256.1.1.1",
    ]
    docs = create_documents_df(spark, [*expected_redactions, *non_pii_texts])
    assert collect_column(redact_personal_data(docs), "redacted") == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_span_model_learns_from_custom_labels(spark):
    rows = [(f"phone 2025550{i:03}", []) for i in range(150)] + [(None, None)]
    rows += [(f"order 2025550{i:03}", [("local_phone", 6, 16)]) for i in range(150)]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    docs = create_documents_df(spark, ["phone 2025550999", "order 2025550999"])
    result = redact_personal_data(docs, fit_span_model(labelled_df, max_texts=200))
    assert collect_column(result, "redacted") == [
        "phone 2025550999",
        "order [LOCAL_PHONE]",
    ]


@pytest.mark.parametrize("unit", ["a", "1", "+1 ", "a@", "a:", "word "])
def test_scans_long_repetitive_text_in_linear_time_without_truncation(unit):
    text = unit * (200_000 // len(unit)) + " ann@example.org"
    assert ("email", len(text) - 15, len(text), 1.0) in default_model().find([text])[0]


def test_handles_edge_case_texts_and_empty_input_and_preserves_other_columns(spark):
    rows = collect_sorted_rows(
        redact_personal_data(create_documents_df(spark, EDGE_CASE_TEXTS * 2))
    )
    assert [(row["pii_spans"], row["redacted"]) for row in rows] == [
        ([], text or "") for text in EDGE_CASE_TEXTS * 2
    ]
    assert redact_personal_data(create_documents_df(spark, [])).collect() == []
    assert_preserves_other_columns(
        redact_personal_data,
        create_documents_df(spark, ["a@b.c"], [None]),
        ["pii_spans", "redacted"],
    )


def test_detects_pii_in_generated_documents_without_shuffle(spark):
    result = run_personal_data(spark, get_scale_dir("sf0.01"))
    for row, doc in zip(
        collect_sorted_rows(result), load_generated_rows("documents"), strict=True
    ):
        spans = find_reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
        assert row["base_sha256"] == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row["spans"].startswith(serialized_spans)
        assert (row["spans"] != serialized_spans) == (
            'token = "' in doc["text"].lower()
        )
    assert "Exchange" not in get_physical_plan(result)

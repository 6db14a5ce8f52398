"""Test PII detection and redaction. All names, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import random_text, table
from tillworks.llm.pii import (
    expectation_maximization,
    fit_span_classifier,
    redact,
    with_pii_spans,
)
from tillworks.llm.pii_rules import LABELING_FUNCTIONS


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
REDACTIONS = {
    "write to jo.doe+x@mail.example.com.": "write to [EMAIL].",
    "é😀 from 10.0.0.255, not 10.0.0.256.7": "é😀 from [IP], not 10.0.0.256.7",
    "card 4111 1111 1111 1111 or +1 (017) 555-0142": "card [CARD] or [PHONE]",
    "my card is 4111-1111-1111-1112, I think": "my card is [CARD], I think",
    "both 4111111111111111 5500005555555559": "both [ACCOUNT_NUMBER] [ACCOUNT_NUMBER]",
    "call (202) 555-0143 today": "call [LOCAL_PHONE] today",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "ask Mary Smith or Dr. Quillfeather": "ask [NAME] or Dr. [NAME]",
    "she lives at 12 Imaginary Street": "she lives at [ADDRESS]",
    "born on 1990-02-03": "born on [BIRTH_DATE]",
}
NON_PII_TEXTS = [
    "released on 2020-02-03 under version 2.0",
    "order number 1234567890123",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "Chapter 3 The Long Winter, by the Victoria Falls",
    "the password is a secret",
]


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "a",
        "Z",
        "é",
        "😀",
        " ",
        ".",
        ".",
        "-",
        "_",
        "+",
        "+1",
        "@",
        "@b.c",
        "(",
        ")",
        "0",
        "25",
    ]
    fragments += ["256", "1.2", "\n", "4111111111111111", "555 0142", "0000", "1.2.3.4"]
    df = table(
        spark,
        [
            (n, "".join(rng.choices(fragments, k=rng.randint(0, 40))))
            for n in range(2500)
        ],
    )
    num_spans = 0
    for row in with_pii_spans(df, fit_span_classifier(df)).collect():
        expected = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                HIGH_CONFIDENCE_RULES.items()
            )
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        )
        spans = [
            (span.kind, span.start, span.end)
            for span in row.personal_data
            if span.certain
        ]
        assert spans == [(kind, start, end) for start, _, kind, end in expected]
        num_spans += len(spans)
    assert num_spans > 2000


def test_redacts_weakly_labelled_spans_and_preserves_non_pii_text(spark):
    clean_texts = [
        *NON_PII_TEXTS,
        None,
        "",
        random_text(random.Random(9), 100_000),
        "a" * 200_000 + "@",
        "1.2." + "7" * 200_000,
    ]
    expected = REDACTIONS | {text: text for text in clean_texts}
    df = table(
        spark,
        [(text, text, "mine") for text in expected] * 2,
        "text string, original string, spans string",
    )
    redacted_df = redact(df, fit_span_classifier(df))
    assert redacted_df.columns == df.columns and redacted_df.count() == 2 * len(
        expected
    )
    assert {row.original: row.text for row in redacted_df.collect()} == expected


def test_em_recovers_labeling_function_accuracies_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(20_000) < 0.5
    lf_accuracies = np.linspace(0.62, 0.97, len(LABELING_FUNCTIONS))
    shape = (len(y_true), len(LABELING_FUNCTIONS))
    votes = np.where((rng.random(shape) < lf_accuracies) == y_true[:, None], 1, -1) * (
        rng.random(shape) < 0.6
    )
    informative_feature = ((rng.random(len(y_true)) < 0.8) == y_true).astype(int)[
        :, None
    ]

    model = expectation_maximization(informative_feature, votes, np.ones(len(y_true)))

    assert model.reliabilities == pytest.approx(lf_accuracies, abs=0.03)
    assert model.trait_weights[0] < 0 < model.trait_weights[1]
    accuracy = np.mean(
        (model.probabilities(informative_feature, votes) > 0.5) == y_true
    )
    assert accuracy > np.mean((votes.sum(axis=1) > 0) == y_true) + 0.03


def test_model_trained_on_empty_table_still_redacts_pii(spark):
    model = fit_span_classifier(table(spark, []))
    assert with_pii_spans(table(spark, []), model).count() == 0
    assert (
        redact(table(spark, [(None, "SSN: 123-45-6789")]), model).first().text
        == "SSN: [SSN]"
    )

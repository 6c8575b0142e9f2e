"""Test PII patterns, the semi-Markov CRF and redaction. All names, numbers and keys are fake."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm.pii import default_tagger, detect_pii, redact, predict_spans
from assayer.llm.pii_examples import generate_synthetic_examples
from assayer.llm.pii_patterns import find_pattern_spans
from assayer.llm.semi_markov import Candidates, TrainingBatch, SemiMarkovCRF
from tests.llm.texts import EDGE_CASE_ROWS, make_dataframe, with_conflicting_columns

FRAGMENTS = [
    *"a@.-+ (1é",
    "0",
    "255.",
    "256.",
    "1.2.",
    "x.y",
    "4111111111111111",
    "+1 (555) 555-0100",
]

REDACTION_CASES = {
    "Write to jo.7@mail1.example.com, or 10.0.0.255.": "Write to [EMAIL], or [IP].",
    "😀 +1 (555) 555-0100 paid with 4111 1111 1111 1111": "😀 [PHONE] paid with [CARD]",
    "then +1 (555) 555-0100 4111111111111111 ran together": "then [PHONE] [CARD] ran together",
    'so token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" is set': 'so token = "[SECRET]" is set',
    "reach joanna at example dot org today": "reach [EMAIL] today",
    "Dr. Ada Quill lives in 12 Larch Street now": "Dr. [NAME] lives in [ADDRESS] now",
    "please call (555) 555-0100 about 000-12-3456": "please call [PHONE] about [SSN]",
}
CLEAN_TEXTS = [
    "Licensed under the Apache License, Version 2.0.\nThe end",
    "It rose 12.5% to $1,234.56 on 2024-03-15 at 12:30:45",
    "order 4111111111111112 is no card and 999.1.2.3 no address",
]


def find_pii_reference(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == find_pii_reference(text)


@pytest.mark.parametrize("seed", range(20))
def test_crf_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 4, 7))
    ]
    crf = SemiMarkovCRF(rng.normal(-0.7, 1, (len(spans), 2)), rng.normal(0, 1, (2, 2)))
    candidates = Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])

    def enumerate_segmentations(min_start: int):
        yield ()
        for entity in (
            (*span, label) for span in spans if span[0] >= min_start for label in (0, 1)
        ):
            yield from ((entity, *rest) for rest in enumerate_segmentations(entity[1]))

    def count_features(path: tuple) -> tuple[np.ndarray, np.ndarray]:
        span_counts = np.zeros((len(spans), 2))
        transition_counts = np.zeros((2, 2))
        for previous, entity in zip((None, *path), path):
            span_counts[spans.index(entity[:2]), entity[2]] = 1
            if previous and previous[1] == entity[0]:
                transition_counts[previous[2], entity[2]] += 1
        return span_counts, transition_counts

    path_counts = {path: count_features(path) for path in enumerate_segmentations(0)}
    potentials = {
        path: math.exp(
            (span_counts * crf.weights).sum()
            + (transition_counts * crf.transitions).sum()
        )
        for path, (span_counts, transition_counts) in path_counts.items()
    }
    assert tuple(crf.decode([candidates])) == max(potentials, key=potentials.get)
    marginals = crf.marginals(
        TrainingBatch(candidates, np.zeros(len(spans), int), np.full(len(spans), -1))
    )
    for i, actual in enumerate(marginals):
        expected = sum(
            potentials[path] * path_counts[path][i] for path in path_counts
        ) / sum(potentials.values())
        assert actual == pytest.approx(expected)


def test_tagger_accuracy_on_held_out_sentences():
    texts, spans = zip(*generate_synthetic_examples(1000, seed=1))
    assert (
        sum(a == b for a, b in zip(predict_spans(texts, default_tagger()), spans))
        >= 990
    )


def test_redacts_pii_and_preserves_clean_text(spark):
    edge_cases = [text for _, text in EDGE_CASE_ROWS] + [
        "a" * 10**6 + "@",
        "7" * 10**5,
        "1 " * 10**5,
    ]
    long_prefix = "word " * 200_000
    cases = [
        *REDACTION_CASES.items(),
        *zip(CLEAN_TEXTS + edge_cases, CLEAN_TEXTS + edge_cases),
        (long_prefix + "a@b.org", long_prefix + "[EMAIL]"),
    ]
    df = with_conflicting_columns(
        make_dataframe(spark, cases, "text string, wanted string")
    )
    redacted = redact(df).collect()
    assert [row.text[-200:] for row in redacted if row.text != row.wanted] == []
    assert len(redacted) == len(cases)


def test_spans_report_code_point_offsets_and_detector(spark):
    rows = [(1, "😀é 1.2.3.4@b.org, password: Tulip42"), *EDGE_CASE_ROWS]
    actual = detect_pii(with_conflicting_columns(make_dataframe(spark, rows))).collect()
    expected = [("email", 3, 16, True), ("ip", 3, 10, True), ("secret", 28, 35, False)]
    assert [list(map(tuple, row.spans)) for row in actual] == [
        expected,
        *[[]] * len(EDGE_CASE_ROWS),
    ]
    assert (
        detect_pii(make_dataframe(spark, [])).isEmpty()
        and redact(make_dataframe(spark, [])).isEmpty()
    )

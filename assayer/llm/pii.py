"""Detect and redact personally identifiable information (PII).

Regex patterns match well-formed emails, IP addresses, card and phone numbers. A semi-Markov CRF
jointly predicts entity boundaries and kinds, and covers what the patterns miss: obfuscated emails,
national phone numbers, credentials, social security numbers, names after a title, and street
addresses.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from assayer.llm.pii_examples import ENTITY_KINDS, Example, generate_synthetic_examples
from assayer.llm.pii_features import TRIGGER_PATTERN, Tokens, find_passages
from assayer.llm.pii_patterns import Span, find_pattern_spans
from assayer.llm.semi_markov import Candidates, TrainingBatch, SemiMarkovCRF, fit_crf
from assayer.llm.text import text_slices

_EXAMPLES_PER_BATCH = 32
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)

Finding = tuple[str, int, int, bool]


def fit_tagger(examples: Iterable[Example], max_examples: int = 6_000) -> SemiMarkovCRF:
    """Train a tagger on up to `max_examples` sentences labelled with spans of `ENTITY_KINDS`."""
    batches = batched(islice(examples, max_examples), _EXAMPLES_PER_BATCH)
    return fit_crf(
        [
            training_batch
            for batch in batches
            for training_batch in _build_training_batch(batch)
        ],
        len(ENTITY_KINDS),
    )


@cache
def default_tagger() -> SemiMarkovCRF:
    """Return the default CRF, trained deterministically on synthetic sentences."""
    return fit_tagger(generate_synthetic_examples(6_000))


def detect_pii(documents: DataFrame, tagger: SemiMarkovCRF | None = None) -> DataFrame:
    """Add a `spans` column of detected PII, an array of (kind, start, end, by_pattern).

    Spans are sorted by start, then in `ENTITY_KINDS` order. Offsets are in code points, end
    exclusive. All pattern matches are included. A tagger span is added unless it is fully covered
    by pattern matches or overlaps one of the same kind. A null or empty text has no spans. Each
    input row produces one output row. An existing `spans` column is replaced.
    """
    detect = _make_detector(documents, tagger)

    @arrow_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row, _, findings in detect(texts):
            spans[row] = findings
        return pa.array(spans, _SPANS_TYPE)

    return documents.withColumn("spans", detect_spans("text"))


def redact(documents: DataFrame, tagger: SemiMarkovCRF | None = None) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Other columns, null texts and
    texts without PII are left unchanged.
    """
    detect = _make_detector(documents, tagger)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        replacements = {
            row: _mask_spans(text, findings) for row, text, findings in detect(texts)
        }
        replace_mask = pa.array(np.isin(np.arange(len(texts)), list(replacements)))
        return pc.replace_with_mask(
            texts, replace_mask, pa.array(replacements.values(), texts.type)
        )

    return documents.withColumn("text", redact_texts("text"))


def _make_detector(
    documents: DataFrame, tagger: SemiMarkovCRF | None
) -> Callable[[pa.Array], Iterator[tuple[int, str, list[Finding]]]]:
    """Build a function that yields (row index, text, findings) for each text containing a trigger."""
    tagger = tagger or default_tagger()
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )

    def detect(column: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
        crf = SemiMarkovCRF(*model_broadcast.value)
        rows = pc.indices_nonzero(pc.match_substring_regex(column, TRIGGER_PATTERN))
        column = column.take(rows)
        for chunk in text_slices(column):
            texts = column[chunk].to_pylist()
            findings = map(_add_pattern_spans, texts, predict_spans(texts, crf))
            yield from zip(rows[chunk].to_pylist(), texts, findings)

    return detect


def predict_spans(texts: Sequence[str], tagger: SemiMarkovCRF) -> list[list[Span]]:
    """Return the entity spans in the highest-scoring segmentation of each text."""
    passages = [
        (row, *bounds)
        for row, text in enumerate(texts)
        for bounds in find_passages(text)
    ]
    tokens = Tokens([texts[row][start:end] for row, start, end in passages])
    spans = [[] for _ in texts]
    for start_token, end_token, label in tagger.decode(tokens.candidates()):
        row, offset, _ = passages[tokens.firsts.searchsorted(start_token, "right") - 1]
        start, end = offset + int(tokens.start[start_token]), offset + int(
            tokens.end[end_token - 1]
        )
        spans[row].append(Span(ENTITY_KINDS[label], start, end))
    return spans


def _add_pattern_spans(text: str, tagged: list[Span]) -> list[Finding]:
    pattern_spans = list(find_pattern_spans(text))
    kind_masks = np.zeros(len(text), np.uint16)
    for kind, start, end in pattern_spans:
        kind_masks[start:end] |= 1 << ENTITY_KINDS.index(kind)

    def is_new(kind: str, start: int, end: int) -> bool:
        span_masks = kind_masks[start:end]
        return (
            not span_masks.all()
            and not (span_masks & 1 << ENTITY_KINDS.index(kind)).any()
        )

    findings = [(*span, True) for span in pattern_spans]
    findings += [(*span, False) for span in tagged if is_new(*span)]
    return sorted(findings, key=lambda span: (span[1], ENTITY_KINDS.index(span[0])))


def _mask_spans(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_training_batch(examples: Sequence[Example]) -> Iterator[TrainingBatch]:
    """Yield the examples as one training batch, or nothing if they have no candidate spans."""
    tokens = Tokens([text for text, _ in examples])
    if candidate_batches := list(tokens.candidates()):
        start, end, features = map(np.concatenate, zip(*candidate_batches))
        sequence_ids = tokens.firsts.searchsorted(start, "right") - 1
        label_by_span = {
            (sequence_id, span.start, span.end): ENTITY_KINDS.index(span.kind)
            for sequence_id, (_, spans) in enumerate(examples)
            for span in spans
        }
        span_keys = zip(
            sequence_ids.tolist(),
            tokens.start[start].tolist(),
            tokens.end[end - 1].tolist(),
        )
        labels = np.array([label_by_span.get(key, -1) for key in span_keys], np.int64)
        first_token = tokens.firsts[sequence_ids]
        yield TrainingBatch(
            Candidates(start - first_token, end - first_token, features),
            sequence_ids,
            labels,
        )

"""Test the quality classifier on held-out texts. Negative examples are corrupted synthetic text."""

from random import Random

import numpy as np
import pytest

from assayer.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    vote,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 40),
)


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(400)]
    return [
        (n, text if n % 2 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (None, 0),
        (201, None),
        (12345, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(make_dataframe(spark, rows + EDGE_CASE_ROWS)),
        make_dataframe(spark, labels, LABELS_SCHEMA),
        150,
    )


def test_votes_are_weighted_by_similarity_and_include_ties():
    cosines = np.array([[1, 0.9, 0.1, 0], [0.5, 0.5, 0.5, 0.5], [-1, 0, -0.5, 0]])
    scores = vote(cosines, np.array([1.0, 0, 0, 0]), n_neighbours=2)
    assert scores == pytest.approx([1 / (1 + 0.9**16), 0.25, 0.5])


def test_filters_out_only_low_quality_held_out_documents(spark, rows, model):
    assert len(model.labels) == 150
    filtered_df = filter_by_quality(
        with_conflicting_columns(make_dataframe(spark, rows[200:])), model
    )
    assert_rows_equal(
        filtered_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows[201::2]],
    )


def test_score_depends_only_on_full_text(spark, rows, model):
    text_with_corrupted_tail = rows[1][1] + TEXT_CORRUPTIONS[0](
        generate_text(Random(1), 200_000)
    )
    edge_cases = [*EDGE_CASE_ROWS, (1, text_with_corrupted_tail)]
    scored_df = score_quality(
        with_conflicting_columns(make_dataframe(spark, edge_cases)), model
    ).select("text", "score")
    reordered_df = make_dataframe(
        spark, [(5, text) for _, text in edge_cases[::-1]]
    ).coalesce(1)
    assert_rows_equal(
        scored_df,
        score_quality(reordered_df, model).select("text", "score"),
        rel=0,
        abs_tol=0,
    )
    scores = dict(scored_df.collect())
    assert scores[None] == scores[""] == 0 and scores[text_with_corrupted_tail] < 0.5
    assert all(0 <= score <= 1 for score in scores.values())


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_model(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(make_dataframe(spark, [(1, "text")]), model), [(1, "text", 0.5)]
    )
    assert filter_by_quality(make_dataframe(spark, []), model).isEmpty()

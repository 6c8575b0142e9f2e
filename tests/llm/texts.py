"""Small test corpora and shared helpers. All texts are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Null and duplicate IDs, null and empty texts, duplicate rows, unusual whitespace and multibyte
# characters.
EDGE_CASE_ROWS = [
    (None, "a text whose row has no id at all"),
    (None, None),
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "this row was delivered twice over"),
    (904, "this row was delivered twice over"),
    (905, "one id with a first text"),
    (905, "the same id with quite another"),
    (906, "Ünï\u00a0cödé 漢字 😀 e\u0301 \x00 ÀB ab\x1cAB"),
    (-7, "ONE"),
]

# Column names that the operators use themselves, for testing name collisions with input columns.
CONFLICTING_COLUMNS = (
    "row key digest data set_id root size draw source_size target copies whole rest score spans "
    "removed kept number offset sequence_id host path rule verdict trust n_rows _salt col"
).split()


def make_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in `CONFLICTING_COLUMNS`, each set to the literal 'mine'."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def generate_text(rng: Random, n_words: int) -> str:
    """Generate words of one to three syllables, with Zipf-distributed syllable frequencies."""
    syllables = "ta ri mon el ku sa vi or ne lu pé da".split()
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = (
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return `text` with up to `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_near_duplicates(seed: int = 0) -> list[tuple]:
    """Generate (doc_id, text) rows of varying length with exact and near duplicates.

    Includes one large duplicate cluster, a chain of successive edits and shared passages.
    """
    rng, texts = Random(seed), []
    passage = generate_text(rng, 60)
    for n_words in (1, 3, 4, 5, 9, 14, 20, 30, 45, 80, 150, 400):
        text = generate_text(rng, n_words)
        texts += [text, text.replace("t", "T"), f"{text} more", f"{passage}\n{text}"]
        texts += [
            replace_random_words(rng, text, n_edits) for n_edits in (1, 1, 2, 4, 9)
        ]
    cluster_text, chain_text = generate_text(rng, 120), generate_text(rng, 100)
    texts += [cluster_text] * 30 + [
        replace_random_words(rng, cluster_text, rng.randint(1, 5)) for _ in range(90)
    ]
    texts += [chain_text := replace_random_words(rng, chain_text, 1) for _ in range(25)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int) -> set[tuple]:
    """Return the distinct shingles of `width` words, lowercasing only ASCII letters."""
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_duplicate_groups(
    rows: list[tuple], width: int, min_percent: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, group_size) by comparing every pair of rows."""
    sets = [shingles_of(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= min_percent * (
                len(left) + len(right) - overlap
            ):
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
    min_ids = (
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    )
    return [
        (r[0], len(s), min_id, len(g))
        for r, s, min_id, g in zip(rows, sets, min_ids, groups)
    ]

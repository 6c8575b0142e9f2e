"""Predefined queries, each applying one operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from assayer.llm import minhash, mixing, packing, pii, quality, search
from assayer.llm.corpus import read_corpus_table
from assayer.llm.jaccard_join import jaccard_groups
from assayer.llm.pii_patterns import PATTERN_KINDS
from assayer.llm.substring_dedup import remove_duplicate_substrings
from assayer.llm.token_counts import UnigramModel, count_tokens
from assayer.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's link graph scores."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash fingerprint of each document."""
    fingerprint = minhash.MinHash().fingerprint("text").alias("fingerprint")
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", fingerprint)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share a MinHash band and at least 80% of their five-word shingles."""
    return minhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix sized at 150% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    mix_plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    return jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), width=4, min_percent=85
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for every twentieth document, querying by its full text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    queries = documents.where(col("doc_id") % 20 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search.search(search.build_index(documents), queries)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in a 4096-token sequence, with a checksum of its token ids."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(documents, path, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on a data directory, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = quality.score_quality(documents, train_quality_model(spark, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(documents).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

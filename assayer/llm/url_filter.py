"""URL classification by allow/block rules, falling back to host link analysis for unmatched URLs.

Trust is personalised PageRank seeded from allowed hosts (Gyongyi et al., 2004). Distrust is seeded
from blocked hosts and runs on the reversed graph, so it propagates to hosts that link to them
(Krishnan and Raj, 2006). Implemented entirely with DataFrame operations.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split_part,
    struct,
    substring_index,
    translate,
    unhex,
    when,
    xxhash64,
)

from assayer.functions.columns import with_pushdown_barrier, explode_cases, make_struct
from assayer.functions.joins import lookup_join, salted_join
from assayer.llm.corpus import restore_original_columns, nest_original_columns
from assayer.sources.scratch import checkpointed

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_EDGES_PER_SLICE = 10_000
_STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """Host and path, such as `example.com/en/`."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    edges: DataFrame | None = None,
    min_distrust: float = 0.05,
    damping: float = 0.85,
    n_steps: int = 20,
) -> DataFrame:
    """Add the columns host, path, rule, verdict, trust and distrust to `pages`.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is
    blocked when its host's distrust is at least `min_distrust` and exceeds its trust. A host's
    trust and distrust seeds are the fractions of its pages that rules allow and block,
    respectively. `edges` holds (source, target) host pairs and defaults to
    `build_host_edges(pages)`.

    A null URL or one without `://` gets an empty host and path, and is allowed. Each input row
    produces one output row, including duplicates. Existing columns with the same names as the
    output columns are overwritten.
    """
    parsed = nest_original_columns(
        pages, url=col("url"), host=extract_host("url"), path=_part("url", 2)
    )
    with_rules = parsed.withColumn(
        "rule", _match_longest_rule(col("host"), col("path"), rules)
    )
    rule_verdict = col("rule.verdict")
    seeds = with_rules.groupBy("host").agg(
        avg(rule_verdict.eqNullSafe(ALLOW).cast("int")).alias("trust"),
        avg(rule_verdict.eqNullSafe(BLOCK).cast("int")).alias("distrust"),
    )
    scores = propagate_trust(
        build_host_edges(pages) if edges is None else edges, seeds, damping, n_steps
    )
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    link_verdict = when(
        (distrust >= min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return restore_original_columns(
        lookup_join(with_rules, scores, ["host"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(rule_verdict, link_verdict),
        trust=trust,
        distrust=distrust,
    )


def extract_host(url: str) -> Column:
    """Extract the ASCII-lowercased host: from the first `://` up to `/`, `?`, `#` or the end."""
    return _ascii_lower(_part(url, 1))


def _part(url: str, number: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, number), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            make_struct(name=lit(rule.name), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct (host, target) edges of the host graph, excluding self-loops.

    A page adds an edge to the host of each of its absolute hyperlinks. If it has the same
    `<article>` as other pages, it also adds an edge to the host of the one with the smallest
    `page_id`, which is treated as the original.
    """
    article = substring_index(
        split_part("html", lit("<article"), lit(2)), "</article>", 1
    )
    links = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    parsed = pages.select(
        "page_id",
        with_pushdown_barrier(host=extract_host("url"), links=links, text=article),
    )
    digest = when(col("text") != "", unhex(md5("text"))).alias("article")
    parsed = checkpointed(
        parsed.where("host != ''").select("page_id", "host", "links", digest)
    )

    link_edges = parsed.select("host", explode("links").alias("target"))
    link_edges = link_edges.withColumn("target", _ascii_lower(col("target")))
    articles = parsed.where(isnotnull("article")).drop("links")
    origins = articles.groupBy("article").agg(
        F.min(struct("page_id", "host"))["host"].alias("target"),
        count("*").alias("n_pages"),
    )
    origins = checkpointed(origins.where(col("n_pages") > 1))
    duplicate_articles = salted_join(articles, origins, ["article"], n_rows="n_pages")
    return (
        link_edges.union(duplicate_articles.select("host", "target"))
        .where("host != target")
        .distinct()
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, n_steps: int = 20
) -> DataFrame:
    """Return (host, trust, distrust) after `n_steps` of PageRank from seeds with the same columns.

    In each iteration, a host receives 1 - `damping` of its seed and distributes `damping` of its
    score evenly among its neighbours. Edges are deduplicated; self-loops and edges with a null
    endpoint are dropped. Scores are rounded to 12 decimal places so that floating-point summation
    order does not break ties.
    """
    edges = edges.toDF("host", "target").where("host != target").distinct()
    directions = {
        "trust": {"host": "host", "target": "target"},
        "distrust": {"host": "target", "target": "host"},
    }
    edges = checkpointed(edges.select(explode_cases("kind", directions)))
    seed_cases = {
        kind: {"score": (1 - damping) * col(kind), "degree": lit(0)}
        for kind in directions
    }
    seed_scores = seeds.select("host", explode_cases("kind", seed_cases)).where(
        col("score") > 0
    )
    edge_sources = edges.select(
        "host", "kind", lit(0.0).alias("score"), lit(1).alias("degree")
    )
    nodes = checkpointed(_sum_contributions(seed_scores.union(edge_sources)))

    # Salt the edges of high-degree hosts into slices to avoid skew, replicating the score per slice.
    n_slices = ceil(col("degree") / _EDGES_PER_SLICE)
    edges = salted_join(edges, nodes, ["host", "kind"], n_rows="degree")
    edges = edges.withColumn("slice", pmod(xxhash64("target"), n_slices))
    edges = checkpointed(edges.select("host", "kind", "slice", "target"))
    scores = nodes
    for step in range(1, n_steps + 1):
        sources = scores.where((col("degree") > 0) & (col("score") > 0))
        sources = sources.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
        contributions = edges.join(sources, ["host", "kind", "slice"])
        contributions = contributions.select(
            "target", "kind", damping * col("score") / col("degree"), lit(0)
        )
        scores = _sum_contributions(nodes.union(contributions))
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
    score_by_kind = {
        kind: when(col("kind") == kind, col("score")).otherwise(0.0)
        for kind in directions
    }
    return scores.groupBy("host").agg(
        *(F.round(F.sum(score_by_kind[kind]), 12).alias(kind) for kind in directions)
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("score", "degree"))
    return contributions.groupBy("host", "kind").agg(*sums)

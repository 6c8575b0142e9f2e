"""An exact, size-aware Jaccard similarity self-join on word shingles.

With shingles sorted by ascending frequency, similar sets overlap within a short prefix. Small sets
enumerate the two-shingle subsets of their prefix and join on those subsets; large sets scan the
posting lists of their prefix. The size boundary is chosen to minimize estimated cost (Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018).
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from assayer.functions.columns import make_struct
from assayer.functions.joins import lookup_join, salted_join
from assayer.llm.arrays import list_sums, offsets_of
from assayer.llm.components import connected_components
from assayer.llm.corpus import restore_original_columns, nest_original_columns
from assayer.llm.shingled import (
    RaggedArray,
    ShingledCorpus,
    build_group_report,
    meets_jaccard_threshold,
    row_key,
    verified_links,
)
from assayer.sources.scratch import checkpointed

# The prefilter samples this multiple of the fraction of unique shingles a matching set may have.
_SCREEN_MARGIN = 1.6
# Up to this many unresolved pairs per posting are verified directly, without another probing pass.
_MAX_DIRECT_PAIRS = 4


def jaccard_groups(
    documents: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id and group_size.

    Each document is represented by its distinct `width`-word shingles, with A-Z lowercased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    `min_percent` (over 50) percent. `component_id` is the smallest `doc_id` in the component.

    Null texts and texts without words never match. Every row counts as a document, so duplicate
    rows match each other and are all returned. `component_id` is null only if all ids in the
    component are. Columns other than `doc_id` and `text` are ignored; empty input gives no rows.
    """
    return build_group_report(_find_similar_groups(documents, width, min_percent))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row from each `jaccard_groups` group.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then arbitrarily.
    Documents without words are always kept.
    """
    grouped = _find_similar_groups(documents, width, min_percent).where(
        col("group_size") > 1
    )
    is_canonical = (col("key") == col("first_key")).alias("stays")
    key_counts = checkpointed(
        grouped.groupBy("key", is_canonical).agg(count("*").alias("n_rows"))
    )
    keyed_df = nest_original_columns(documents, key=row_key())
    deduped_df = lookup_join(
        keyed_df, key_counts.where("n_rows > 1 OR NOT stays"), ["key"], "anti", "n_rows"
    )
    duplicate_keys = key_counts.where("n_rows > 1 AND stays")
    if not duplicate_keys.isEmpty():
        canonical_df = lookup_join(
            keyed_df, duplicate_keys, ["key"], "semi", "n_rows"
        ).dropDuplicates(["key"])
        deduped_df = deduped_df.unionByName(canonical_df)
    return restore_original_columns(deduped_df)


def _find_similar_groups(
    documents: DataFrame, width: int, min_percent: int
) -> DataFrame:
    validate_min_percent(min_percent)
    sample_fraction = min(1.0, _SCREEN_MARGIN * (100 - min_percent) / 100)
    max_hash = np.uint64(max(0, int(sample_fraction * 2**64) - 1))

    def sample_shingles(shingles: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        is_sampled = shingles <= max_hash
        return shingles[is_sampled], offsets_of(list_sums(is_sampled, offsets))

    # Sampling one hash range is enough to prove that most sets have too many unique shingles to
    # match any other set. Only the remaining sets are joined on all of their shingles.
    corpus = ShingledCorpus(documents, width, sample_shingles)
    unique_counts = (
        corpus.sketch_entries()
        .groupBy("entry")
        .agg(count("*").alias("n_sets"), F.min("set_id").alias("set_id"))
        .where(col("n_sets") == 1)
        .groupBy("set_id")
        .agg(count("*").alias("n_own"))
    )
    size = col("n_shingles")
    is_candidate = size - coalesce("n_own", lit(0)) >= _min_overlap(size, min_percent)
    sets = corpus.shingles_of(
        corpus.sets.join(unique_counts, "set_id", "left").where(is_candidate)
    )
    return corpus.groups(find_similar_components(sets, min_percent))


def validate_min_percent(min_percent: int) -> None:
    """Require a threshold in (50, 100], so that distinct sets cannot match on a single shingle."""
    if not 50 < min_percent <= 100:
        raise ValueError(
            f"min_percent must be over 50 and at most 100, not {min_percent}"
        )


def find_similar_components(
    sets: DataFrame, min_percent: int, boundary: int | None = None
) -> DataFrame:
    """Return the connected components, as (node, root), of distinct (set_id, shingles) rows.

    Sets with at most `boundary` shingles count as small. The default minimizes estimated cost.
    """
    prefixes = checkpointed(_build_prefixes(sets, min_percent))
    if boundary is None:
        boundary = choose_size_boundary(prefixes)
    is_small = col("size") <= boundary
    subset_postings = _build_subset_postings(prefixes.where(is_small))
    # Small sets are indexed only for large sets to probe, and only if big enough to match one.
    indexed_prefixes = prefixes.where(100 * col("size") >= min_percent * (boundary + 1))
    list_postings = _build_list_postings(indexed_prefixes, seeks=~is_small)
    return _merge_components(
        subset_postings.unionByName(list_postings), sets, min_percent
    )


def _min_overlap(size: Column, min_percent: int) -> Column:
    return ceil(size.cast("long") * min_percent / 100)


def _build_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's rarest shared shingles, enough to include two from any matching set."""
    entries = sets.select(
        "set_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    counts = entries.groupBy("shingle").agg(count("*").alias("n_sets"))
    counts = checkpointed(counts.where(col("n_sets") > 1))
    shared = salted_join(entries, counts, ["shingle"], n_rows="n_sets")
    rarest_first = sort_array(collect_list(struct("n_sets", "shingle")))
    ordered = shared.repartition("set_id").groupBy("set_id", "size")
    ordered = ordered.agg(rarest_first.alias("shared"), count("*").alias("n_shared"))
    slack = col("n_shared") - _min_overlap(col("size"), min_percent)
    return ordered.where(slack >= 0).select(
        "set_id",
        col("size").cast("long").alias("size"),
        "n_shared",
        F.slice("shared", 1, (slack + 2).cast("int")).alias("prefix"),
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the cheapest set size at which to switch from enumerating subsets to scanning lists.

    A posting list costs its length, capped at `_MAX_DIRECT_PAIRS` because longer lists are probed
    rather than scanned by every member. Sizes are binned in geometric steps of 2^(1/4), so at most
    125 rows are collected to the driver.
    """
    prefix_length = F.size("prefix").cast("double")
    n_subsets = prefix_length * (prefix_length - 1) / 2
    entries_scanned = aggregate(
        "prefix.n_sets", lit(0.0), lambda acc, n: acc + least(n, lit(_MAX_DIRECT_PAIRS))
    )
    size_bins = prefixes.groupBy(ceil(4 * log2("size"))).agg(
        F.max("size").alias("size"),
        F.sum(n_subsets - entries_scanned).alias("extra_cost"),
    )
    sizes, extra_costs = zip(
        (0, 0.0), *sorted(size_bins.select("size", "extra_cost").collect())
    )
    return sizes[np.cumsum(extra_costs).argmin()]


def _build_postings(
    df: DataFrame, bucket: Column, room: Column, seeks: Column
) -> DataFrame:
    """Select the posting columns.

    `room` is an upper bound on the overlap with a set first encountered in this bucket. A pair is
    a candidate only if `seeks` is true for at least one of its postings.
    """
    return df.select(
        bucket.alias("bucket"),
        "set_id",
        "size",
        room.alias("room"),
        seeks.alias("seeks"),
    )


def _build_subset_postings(prefixes: DataFrame) -> DataFrame:
    exploded = prefixes.select(
        "*", posexplode("prefix.shingle").alias("place", "second")
    )
    subsets = exploded.withColumn(
        "first", explode(F.slice("prefix.shingle", 1, col("place")))
    )
    max_overlap = col("n_shared") - col("place") + 1
    return _build_postings(subsets, xxhash64("first", "second"), max_overlap, lit(True))


def _build_list_postings(prefixes: DataFrame, seeks: Column) -> DataFrame:
    entries = prefixes.select(
        "*", posexplode("prefix.shingle").alias("place", "shingle")
    )
    return _build_postings(
        entries, col("shingle"), col("n_shared") - col("place"), seeks
    )


def _merge_components(
    postings: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Verify candidate pairs that share a bucket until no further match could merge components.

    Pairs within a component are never generated. Each pass probes a bucket with its most central
    set, which merges a cluster of near-duplicates in linear time. Once few pairs are unresolved, or
    progress stalls, a final pass probes each bucket with all sets outside its largest component.
    """
    components = sets.sparkSession.createDataFrame([], "node bigint, root bigint")
    prev_unresolved = math.inf
    while True:
        postings = checkpointed(
            _filter_unresolved_postings(postings, components, min_percent)
        )
        pair_count = when(col("is_outside"), col("n_members").cast("double"))
        n_postings, n_unresolved = postings.agg(count("*"), F.sum(pair_count)).first()
        if not n_unresolved:
            return components
        is_final_pass = (
            n_unresolved <= _MAX_DIRECT_PAIRS * n_postings
            or n_unresolved > 0.8 * prev_unresolved
        )
        probe = make_struct(
            seeks="seeks",
            centrality=col("room") / col("size"),
            set_id="set_id",
            root="root",
            size="size",
            room="room",
        )
        probes = postings.where("is_outside").select("bucket", probe.alias("probe"))
        if not is_final_pass:
            probes = probes.groupBy("bucket").agg(F.max("probe").alias("probe"))
        max_overlap = least("room", "probe.room")
        candidates = salted_join(postings, probes, ["bucket"]).where(
            (col("root") != col("probe.root"))
            & (col("seeks") | col("probe.seeks"))
            & meets_jaccard_threshold(
                max_overlap, col("size"), col("probe.size"), min_percent
            )
        )
        pairs = candidates.select("set_id", col("probe.set_id").alias("probe_id"))
        components = connected_components(
            components.union(verified_links(pairs, sets, min_percent))
        )
        if is_final_pass:
            return components
        used_probes = probes.select("bucket", "probe.set_id")
        postings = postings.join(used_probes, ["bucket", "set_id"], "anti")
        prev_unresolved = n_unresolved


def _filter_unresolved_postings(
    postings: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Keep postings that could merge components, flagging those outside their bucket's largest."""
    postings_with_root = checkpointed(
        postings.select("bucket", "set_id", "size", "room", "seeks")
        .join(components.toDF("set_id", "root"), "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
    )
    component_stats = postings_with_root.groupBy("bucket", "root").agg(
        count("*").alias("n"),
        F.min("size").alias("size"),
        F.min(col("size") / col("room")).alias("remoteness"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("n_parts"),
        F.sum("n").alias("n_members"),
        F.min("size").alias("least_size"),
        # Break size ties so the most central component stays outside and can supply the probe.
        F.max(struct("n", "remoteness", "root"))["root"].alias("main_root"),
    )
    bucket_stats = checkpointed(bucket_stats.where(col("n_parts") > 1))
    return (
        salted_join(postings_with_root, bucket_stats, ["bucket"], n_rows="n_members")
        .where(
            meets_jaccard_threshold(
                col("room"), col("size"), col("least_size"), min_percent
            )
        )
        .withColumn("is_outside", col("root") != col("main_root"))
        .drop("n_parts", "least_size", "main_root")
    )

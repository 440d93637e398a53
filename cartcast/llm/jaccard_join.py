"""Exact Jaccard similarity self-join over document shingle sets, with set-relation skipping.

1. Prune texts with too many shingles found in no other text, and deduplicate identical sets.
2. Sort each remaining set by ascending shingle frequency. Two sets can match only if their prefixes
   overlap, so only prefixes are indexed (prefix filtering).
3. Group sets that share their longest posting list into "families" of bounded size. Near-duplicates
   usually share that list, so a list with thousands of them shrinks to a few families.
4. Probe the posting lists for candidate family pairs, skipping blocks by position.
5. Verify each candidate pair as one unit of work. Each set's results are derived incrementally from the
   previous set's. The output is link (match) counts and one edge per set, never the matching pairs.

Posting lists, families and duplicate groups are never truncated; large ones are split across tasks.
Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm import skipping
from cartcast.llm.columns import sha256_digest, pack_rows, unpack_rows, sanitize_text
from cartcast.llm.components import connected_components
from cartcast.llm.shingles import SimilaritySettings, find_candidate_texts, text_key
from cartcast.llm.tasks import row_udf, materialize_and_clean_shuffle
from cartcast.operators.lookup import (
    Lookup,
    count_lookup,
    join_lookup,
    join_salted,
    build_key_lookup,
)
from cartcast.sources.scratch import scratch_space, stage


@dataclass(frozen=True)
class TaskLimits:
    """Approximate limits for one unit of work: sets and shingles per family, and entries per posting list chunk.

    These limits do not affect the output.
    """

    family_sets: int = 256
    family_shingles: int = 2**20
    list_entries: int = 512


def jaccard_join(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each (``doc_id``, ``text``) row.

    ``n_links`` is the number of other rows it matches, and ``component_id`` is the smallest id in its
    connected component, including its own. Null or wordless texts match nothing. Duplicate rows match each
    other. Rows with a null id are matched as usual, but ``component_id`` is null only if all of the
    component's ids are null.
    """
    return _assign_components(docs, similarity, limits).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, unchanged. Ties are broken by hash."""
    matched_docs = _assign_components(docs, similarity, limits).filter("n_links > 0")
    matched_texts = matched_docs.groupBy("digest", "component_id", "is_first_text").agg(
        F.count("*").alias("n_rows")
    )
    keyed_docs = pack_rows(
        docs, doc_id=F.col("doc_id"), digest=sha256_digest(sanitize_text())
    )
    keyed_docs = join_lookup(
        keyed_docs, Lookup.of(matched_texts, weight="n_rows"), ["digest"], ["doc_id"]
    )
    min_hash_row = F.min_by("original", F.xxhash64(F.to_json("original"))).alias(
        "original"
    )
    representatives = (
        keyed_docs.filter("is_first_text AND doc_id <=> component_id")
        .groupBy("digest")
        .agg(min_hash_row)
    )
    return unpack_rows(
        keyed_docs.filter("n_rows IS NULL")
        .select("original")
        .union(representatives.select("original"))
    )


def _assign_components(
    docs: DataFrame, similarity: SimilaritySettings, limits: TaskLimits
) -> DataFrame:
    """Return the ``jaccard_join`` columns plus each text's ``digest`` and ``is_first_text``.

    ``is_first_text`` flags rows with the same text as their component's representative.
    """
    with scratch_space():
        doc_sets = stage(_build_shingle_sets(docs, similarity))
        sets = stage(_deduplicate_sets(doc_sets))
        candidate_sets = sets.filter("shingles IS NOT NULL")
        prefixes = _build_prefix_index(candidate_sets, similarity)
        membership = _assign_families(prefixes, limits)
        candidate_pairs = _find_candidate_pairs(
            prefixes, membership, similarity, limits
        )
        links = materialize_and_clean_shuffle(
            _verify_candidate_pairs(
                candidate_sets.join(membership, "set_id"), candidate_pairs, similarity
            )
        )
        joined = join_lookup(
            doc_sets.drop("shingles"),
            _build_component_lookup(sets, links),
            ["set_key"],
            ["doc_id"],
        )
        result = joined.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "digest",
            "digest = first_digest AS is_first_text",
        )
        return materialize_and_clean_shuffle(result, is_result=True)


def _build_shingle_sets(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each row's shingle set: ``size``, ``set_key`` (null if empty) and ``shingles`` (candidates only)."""

    def shingle_text(text: bytes, is_candidate: bool | None) -> tuple:
        shingles = similarity.shingles(text)
        packed = shingles.tobytes()
        return (
            len(shingles),
            xxhash.xxh3_128_digest(packed) if packed else None,
            packed if is_candidate else None,
        )

    candidate_lookup = build_key_lookup(
        materialize_and_clean_shuffle(find_candidate_texts(docs, similarity)),
        "text_key",
    )
    keyed_docs = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        sanitize_text().cast("binary").alias("text"),
    )
    shingle_set = row_udf(shingle_text, "size bigint, set_key binary, shingles binary")(
        "text", "listed"
    )
    keyed_docs = join_lookup(
        keyed_docs, candidate_lookup, ["text_key"], ["doc_id"]
    ).withColumn("described", shingle_set)
    return keyed_docs.select(
        "doc_id", sha256_digest(F.col("text")).alias("digest"), "described.*"
    )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return the distinct sets that are duplicated or are candidates, each with a representative row in ``first``."""
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    ).alias("first")
    sets = doc_sets.filter("size > 0").groupBy("set_key", "size")
    sets = sets.agg(
        F.count("*").alias("copies"),
        representative,
        F.max("shingles").alias("shingles"),
    )
    return sets.filter("copies > 1 OR shingles IS NOT NULL").withColumn(
        "set_id", F.monotonically_increasing_id()
    )


@scratch_space()
def _build_prefix_index(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build the inverted prefix index with columns ``set_id``, ``size``, ``shingle`` and ``rest``.

    ``rest`` is the length of the set's suffix starting at this shingle. Shingles unique to one set
    sort first and do not need to be indexed.
    """
    unpack_udf = row_udf(
        lambda packed: np.frombuffer(packed, np.int64), "array<bigint>"
    )
    set_shingles = sets.select(
        "set_id", "size", F.explode(unpack_udf("shingles")).alias("shingle")
    )
    shingle_counts = count_lookup(set_shingles, ["shingle"], "holders", at_least=2)
    shared_shingles = join_salted(
        set_shingles, shingle_counts, ["shingle"], ["set_id"]
    ).filter("holders IS NOT NULL")
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    postings = shared_shingles.select(
        "set_id", "size", "shingle", F.row_number().over(frequency_window).alias("rest")
    )
    return materialize_and_clean_shuffle(
        postings.filter(similarity.can_reach(F.col("rest"), F.col("size"))),
        is_result=True,
    )


@scratch_space()
def _assign_families(prefixes: DataFrame, limits: TaskLimits) -> DataFrame:
    """Assign a ``family`` to each ``set_id`` that shares a posting list with another set."""
    list_lengths = count_lookup(prefixes, ["shingle"], "length", at_least=2)
    shared_postings = join_salted(
        prefixes, list_lengths, ["shingle"], ["set_id"]
    ).filter("length IS NOT NULL")
    longest_lists = shared_postings.groupBy("set_id", "size").agg(
        F.max(F.struct("length", "shingle"))["shingle"].alias("shingle")
    )
    size_bucket = F.pow(2, F.ceil(F.log2("size")))
    capacity = F.least(
        F.lit(limits.family_sets), F.ceil(limits.family_shingles / size_bucket)
    )
    keyed_sets = materialize_and_clean_shuffle(
        longest_lists.select(
            "set_id",
            F.xxhash64("shingle", size_bucket).alias("kin"),
            capacity.alias("capacity"),
        )
    )
    sets_with_counts = join_lookup(
        keyed_sets, count_lookup(keyed_sets, ["kin"], "n_kin"), ["kin"], ["set_id"]
    )
    family = F.expr(
        "xxhash64(kin, pmod(xxhash64(set_id), ceil(n_kin / capacity))) AS family"
    )
    return materialize_and_clean_shuffle(
        sets_with_counts.select("set_id", family), is_result=True
    )


def _find_candidate_pairs(
    prefixes: DataFrame,
    membership: DataFrame,
    similarity: SimilaritySettings,
    limits: TaskLimits,
) -> DataFrame:
    """Return candidate family pairs (``low``, ``high``), including self-pairs for matches within a family.

    A family appears once per posting list, with the minimum size and maximum suffix length of its members
    in that list, so it passes any filter that a member would. Long lists are chunked and probed pairwise.
    """
    postings = prefixes.join(membership, "set_id").groupBy("shingle", "family")
    postings = materialize_and_clean_shuffle(
        postings.agg(
            F.min("size").alias("size"),
            (F.min("size") - F.max("rest")).alias("position"),
        )
    )
    list_lengths = count_lookup(postings, ["shingle"], "length", at_least=2)
    posting_sql = "struct(family, size, position)"
    chunk_pairs = (
        join_lookup(postings, list_lengths, ["shingle"], ["family"])
        .filter("length IS NOT NULL")
        .withColumn("pieces", F.ceil(F.col("length") / limits.list_entries))
        .selectExpr(
            "*",
            "pmod(family, pieces) AS piece",
            "explode(sequence(0, pieces - 1)) AS other",
        )
        .groupBy("shingle", F.least("piece", "other"), F.greatest("piece", "other"))
        .agg(
            F.expr(
                f"collect_list({posting_sql}) FILTER (WHERE piece <= other) AS probes"
            ),
            F.expr(
                f"collect_list({posting_sql}) FILTER (WHERE piece >= other) AS entries"
            ),
        )
    )
    probe_udf = row_udf(
        partial(skipping.probe_list, similarity.ratio),
        "array<struct<low: bigint, high: bigint>>",
    )
    self_pairs = (
        membership.groupBy("family")
        .count()
        .filter("count > 1")
        .selectExpr("family AS low", "family AS high")
    )
    return (
        chunk_pairs.select(F.inline(probe_udf("probes", "entries")))
        .distinct()
        .union(self_pairs)
    )


def _verify_candidate_pairs(
    members: DataFrame, candidate_pairs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify each family pair, returning ``set_id``, a ``root`` it is connected to, and a partial ``n_links`` count."""
    chain_udf = row_udf(skipping.chain_family, skipping.MEMBERS_TYPE)
    families = members.groupBy("family").agg(
        F.collect_list(F.struct("set_id", "copies", "shingles")).alias("sets")
    )
    families = materialize_and_clean_shuffle(
        families.select("family", chain_udf("sets").alias("members"))
    )
    exploded_pairs = candidate_pairs.selectExpr(
        "low", "high", "explode(array_distinct(array(low, high))) AS family"
    )
    # Adaptive query execution splits the skewed partition when a family appears in many pairs.
    pair_members = (
        exploded_pairs.join(families.hint("merge"), "family")
        .groupBy("low", "high")
        .agg(F.collect_list("members"))
    )
    compare_udf = row_udf(
        partial(skipping.compare_families, similarity.ratio),
        "array<struct<set_id: bigint, root: bigint, n_links: bigint>>",
    )
    return pair_members.select(F.inline(compare_udf(pair_members[2])))


def _build_component_lookup(sets: DataFrame, links: DataFrame) -> Lookup:
    """Build a lookup from ``set_key`` to its per-row link count and its component's representative row."""
    components = connected_components(
        links.selectExpr("set_id AS a", "root AS b")
    ).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labelled_sets = (
        sets.drop("shingles")
        .join(link_counts, "set_id", "left")
        .join(components, "set_id", "left")
    )
    labelled_sets = materialize_and_clean_shuffle(
        labelled_sets.withColumn("component", F.coalesce("component", "set_id"))
    )
    representatives = labelled_sets.groupBy("component").agg(
        F.min("first").alias("first"), F.count("*").alias("n_sets")
    )
    representatives = representatives.selectExpr(
        "component",
        "n_sets",
        "first.doc_id AS first_id",
        "first.digest AS first_digest",
    )
    joined = join_lookup(
        labelled_sets,
        Lookup.of(representatives, weight="n_sets"),
        ["component"],
        ["set_id"],
    )
    n_links_sql = "copies - 1 + coalesce(n_links, 0) AS n_links"
    return Lookup.of(
        joined.selectExpr("set_key", "copies", "first_id", "first_digest", n_links_sql),
        weight="copies",
    )

"""An exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps and prune nothing, so Spark first
generates candidates with filters that produce no false negatives:

1. Each document uses its smallest shingle hashes as probes. Similar sets share a known minimum
   number of probes (the adaptive prefix filter of Wang, Li and Feng, 2012), which eliminates most
   documents.
2. Candidates are deduplicated by shingle set, and each set's shingles are sorted by frequency among
   the candidates. Two similar sets share one of their rarest shingles, their *prefix*.
3. Sets whose shingles mostly first occur in the same document form a *cell*, which is partitioned
   into *tiles* of bounded size. Each set is replicated to the cells whose prefixes overlap its own.

For each tile pair, a signature tree is built per side and a dual-tree traversal finds all links
(pairs that meet the threshold). It returns a spanning forest and a link count per set, never the
pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    iter_text_batches,
)
from fundloom.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    nest_row,
    document_key,
    scratch_tables,
    materialize,
    unnest_row,
)
from fundloom.llm.signature_tree import link_sets
from fundloom.llm.words import TokenizedTexts
from fundloom.operators.components import find_connected_components
from fundloom.operators.joins import lookup_join

_PROFILE_SCHEMA = "doc_id long, variant int, size long, digest binary, quorum long, probes array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, variant int, size long, copies long, overlap long, shingles array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold, shingle length and per-task tile size limits.

    A text's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a
    shorter text becomes a single shingle. Shingles are compared by 64-bit hash. The tile limits
    only control partitioning and never change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_sets: int = 512
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold within (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also a match's minimum size."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)

    def common_probes(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of the smallest shingles shared with any match a set's probes contain."""
        min_overlap = self.least_overlap(sizes)
        return np.minimum((sizes - min_overlap) // 2 + 1, min_overlap)

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_batches(batches):
            shingles, offsets = TokenizedTexts(chunk["text"], lower=True).shingle_sets(
                self.shingle_words
            )
            sizes = np.diff(offsets)
            n_probes = sizes - self.least_overlap(sizes) + self.common_probes(sizes)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "variant": chunk["variant"],
                    "size": sizes,
                    "digest": list(
                        map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                    ),
                    "quorum": self.common_probes(self.least_overlap(sizes)),
                    "probes": to_list_array(
                        shingles[concat_ranges(offsets[:-1], n_probes)],
                        lengths_to_offsets(n_probes),
                    ),
                }
            )

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_batches(batches):
            shingles, offsets = TokenizedTexts(chunk["text"], lower=True).shingle_sets(
                self.shingle_words
            )
            yield (
                chunk.drop_columns(["text"])
                .append_column(
                    "overlap", pa.array(self.least_overlap(np.diff(offsets)))
                )
                .append_column("shingles", to_list_array(shingles, offsets))
            )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by the Jaccard similarity of their shingle sets.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and, if ``count_links`` is set, ``n_links`` (the number of other
    rows it matches). Counting requires comparing all tiles of a large near-duplicate cluster;
    without it, sets already known to be connected are not compared.

    A null text or a text without words has no shingles and matches nothing. Duplicate rows match
    each other. Rows with the same id but different texts are compared independently and end up in
    the same component. Rows with a null id are dropped, and other columns are ignored.
    """
    clusters = _cluster_documents(docs, similarity, count_links).drop("variant")
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id per ``jaccard_join`` component, preserving all columns.

    Texts without words match nothing and are therefore kept. Rows with a null id are dropped.
    """
    clusters = _cluster_documents(docs, similarity, count_links=False)
    representatives = clusters.filter(col("doc_id") == col("component_id"))
    retained_keys = representatives.groupBy("doc_id").agg(
        F.min("variant").alias("variant")
    )
    rows = nest_row(docs, *document_key()).join(
        retained_keys, DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    return unnest_row(rows.dropDuplicates(DOCUMENT_KEY_COLUMNS))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.filter(col("doc_id").isNotNull()).select(*document_key(), "text")
    with scratch_tables(spark) as persist:
        with scratch_tables(spark) as persist_temp:
            profiles_with_probes = persist_temp(
                texts.mapInArrow(similarity.profiles, _PROFILE_SCHEMA)
            )
            candidate_ids = persist(_find_candidate_ids(profiles_with_probes))
            profiles = persist(profiles_with_probes.drop("quorum", "probes"))
        distinct_sets = persist(_deduplicate_sets(profiles))
        candidate_docs = distinct_sets.join(candidate_ids, "doc_id", "left_semi").drop(
            "digest"
        )
        with scratch_tables(spark) as persist_temp:
            sets = texts.join(candidate_docs, DOCUMENT_KEY_COLUMNS).dropDuplicates(
                DOCUMENT_KEY_COLUMNS
            )
            sets = sets.mapInArrow(similarity.sets, _SHINGLE_SET_SCHEMA)
            sets = persist_temp(
                sets.withColumn("set_no", monotonically_increasing_id())
            )
            candidate_sets = persist(_build_candidate_sets(sets, similarity))
        links = _find_links(candidate_sets, similarity, count_links, persist)
        edges = links.select("doc_id", "root").union(
            _build_duplicate_id_edges(profiles, distinct_sets)
        )
        roots = find_connected_components(edges, persist)
        return materialize(
            _build_document_results(profiles, distinct_sets, links, roots)
        )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its minimum document key and occurrence count."""
    return (
        profiles.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.*", "digest", "size", "copies")
    )


def _find_candidate_ids(profiles: DataFrame) -> DataFrame:
    """Return the ids of documents that share enough probes with others to possibly match."""
    probes = profiles.select("doc_id", "quorum", explode("probes").alias("shingle"))
    return (
        lookup_join(
            probes, _find_shared_shingles(probes, "doc_id"), ["shingle"], "left_semi"
        )
        .groupBy("doc_id", "quorum")
        .count()
        .filter(col("count") >= col("quorum"))
        .select("doc_id")
    )


def _find_shared_shingles(postings: DataFrame, id_column: str) -> DataFrame:
    return (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min(id_column).alias("first_holder"))
        .filter(col("holders") > 1)
    )


def _build_candidate_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the sets with enough shared shingles and assign each to a cell.

    Only shared shingles are retained, rarest first. ``reach`` is the maximum size of a matching
    set. ``typical`` is higher the more of a set's shingles occur in many other sets.
    """
    postings = sets.select("set_no", explode("shingles").alias("shingle"))
    shared = col("shared")
    n_shared = size("shared")
    ratio = similarity.ratio
    max_combined_size_sql = (
        f"size(shared) * {ratio.numerator + ratio.denominator}L div {ratio.numerator}"
    )
    return (
        lookup_join(
            postings, _find_shared_shingles(postings, "set_no"), ["shingle"], "inner"
        )
        .groupBy("set_no")
        .agg(
            collect_list(struct("holders", "shingle", "first_holder")).alias("shared"),
            F.sum(log("holders")).alias("spread"),
        )
        .join(sets.drop("shingles"), "set_no")
        .filter(n_shared >= col("overlap"))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "set_no",
            "size",
            "copies",
            sort_array(shared)["shingle"].alias("shingles"),
            (n_shared - col("overlap") + 1).cast("int").alias("prefix"),
            (expr(max_combined_size_sql) - col("size")).alias("reach"),
            (col("spread") * n_shared / col("size")).alias("typical"),
            get(sort_array(shared["first_holder"]), shiftright(n_shared, 1)).alias(
                "cell"
            ),
        )
    )


def _find_links(
    sets: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    persist: Materializer,
) -> DataFrame:
    """Return each matched set's minimum connected id and weighted link count, per tile pair."""
    if count_links:
        return persist(
            _join_across_tiles(
                sets.withColumn("settled", lit(False)), similarity, persist
            )
        )
    intra_tile_links = persist(_join_with_pivots(sets, similarity))
    pivot_connected = (
        intra_tile_links.filter("settled")
        .select(*DOCUMENT_KEY_COLUMNS, "settled")
        .distinct()
    )
    flagged_sets = sets.join(pivot_connected, DOCUMENT_KEY_COLUMNS, "left").fillna(
        {"settled": False}
    )
    return intra_tile_links.union(
        persist(_join_across_tiles(persist(flagged_sets), similarity, persist))
    )


def _plan_cells(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    required_tiles = greatest(
        F.count("*") / similarity.tile_sets, F.sum("size") / similarity.tile_shingles
    )
    return sets.groupBy("cell").agg(
        least(ceil(required_tiles), F.count("*")).alias("tiles"),
        F.max(struct("typical", "set_no"))["set_no"].alias("pivot"),
    )


def _assign_tiles(sets: DataFrame, cells: DataFrame) -> DataFrame:
    tile = pmod(xxhash64("set_no"), col("tiles"))
    return lookup_join(sets, cells, ["cell"], "inner").withColumn("tile", tile)


def _index_sequence(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _join_with_pivots(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Join each tile with itself and with its cell's pivot, the most representative set."""
    is_pivot = col("set_no") == col("pivot")
    target_tiles = when(is_pivot, _index_sequence("tiles")).otherwise(array("tile"))
    tiled_sets = _assign_tiles(sets, _plan_cells(sets, similarity)).withColumn(
        "tile", explode(target_tiles)
    )
    tile_key = struct("cell", "tile")
    return _traverse(tiled_sets, tile_key, tile_key, is_pivot, similarity)


def _join_across_tiles(
    sets: DataFrame, similarity: SimilarityConfig, persist: Materializer
) -> DataFrame:
    """Join each set against all tiles of the cells that may contain a match.

    Cells are first subdivided to skip unnecessary comparisons: between sets already connected to
    the same pivot (``settled``), and between sets that can only match sets smaller than themselves.
    """
    can_match_same_size = (col("reach") >= col("size")).alias("level")
    sets = sets.withColumn(
        "cell", struct(col("cell").alias("origin"), "settled", can_match_same_size)
    )
    prefixes = explode(F.slice("shingles", 1, col("prefix"))).alias("shingle")
    postings = sets.select("set_no", "cell", "size", "reach", prefixes)
    prefix_index = postings.groupBy("shingle", col("cell").alias("host")).agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    target_cells = (
        lookup_join(postings, prefix_index, ["shingle"], "inner")
        .filter("cell != host OR holders > 1")
        .filter("NOT (cell.settled AND host.settled AND cell.origin = host.origin)")
        .filter("(cell.level OR host.level) AND size <= furthest AND smallest <= reach")
        .select("set_no", "host")
        .distinct()
    )
    cells = persist(_plan_cells(sets, similarity))
    target_cells = lookup_join(
        target_cells, cells.selectExpr("cell AS host", "tiles AS host_tiles"), ["host"]
    )
    replicated_sets = _assign_tiles(sets.join(target_cells, "set_no"), cells)
    replicated_sets = replicated_sets.withColumn(
        "host_tile", explode(_index_sequence("host_tiles"))
    )
    target_tile_key = struct(col("host").alias("cell"), col("host_tile").alias("tile"))
    return _traverse(
        replicated_sets, struct("cell", "tile"), target_tile_key, lit(False), similarity
    )


def _traverse(
    sets: DataFrame,
    own: Column,
    other: Column,
    is_pivot: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Group sets by unordered tile pair and find their links. A tile may be paired with itself."""

    def join_tile_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        sizes, copies, on_right = (
            group[name].to_numpy() for name in ("size", "copies", "on_right")
        )
        roots = link_counts = np.zeros(len(group), np.int64)
        if len(group) > 1 and (
            group["alone"][0].as_py() or 0 < on_right.sum() < len(group)
        ):
            shingles = from_list_array(group["shingles"])
            roots, link_counts = link_sets(
                *shingles, sizes, copies, on_right, similarity.ratio
            )
        result_columns = {
            **{name: group[name] for name in DOCUMENT_KEY_COLUMNS},
            "root": group["doc_id"].take(roots),
            "links": link_counts,
            "settled": np.isin(roots, roots[group["is_pivot"].to_numpy()]),
        }
        return pa.table(result_columns).filter(pa.array(link_counts > 0))

    tile_pair_columns = {
        "meeting": array(least(own, other), greatest(own, other)),
        "on_right": own > other,
        "alone": own == other,
        "is_pivot": is_pivot,
    }
    return (
        sets.withColumns(tile_pair_columns)
        .select(*tile_pair_columns, *DOCUMENT_KEY_COLUMNS, "size", "copies", "shingles")
        .groupBy("meeting")
        .applyInArrow(
            join_tile_pair,
            "doc_id long, variant int, root long, links long, settled boolean",
        )
    )


def _build_duplicate_id_edges(
    profiles: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Build edges from each id with multiple texts to those texts' representative documents."""
    duplicate_ids = profiles.groupBy("doc_id").agg(
        collect_set("digest").alias("digests")
    )
    duplicate_ids = duplicate_ids.filter(size("digests") > 1).select(
        "doc_id", explode("digests").alias("digest")
    )
    representatives = distinct_sets.select("digest", col("doc_id").alias("root"))
    return duplicate_ids.join(representatives, "digest").select("doc_id", "root")


def _build_document_results(
    profiles: DataFrame, distinct_sets: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    link_counts = links.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sum("links").alias("links")
    )
    set_results = (
        distinct_sets.join(link_counts, DOCUMENT_KEY_COLUMNS, "left")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "digest",
            coalesce("root", "doc_id").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
        )
    )
    return lookup_join(profiles, set_results, ["digest"]).select(
        *DOCUMENT_KEY_COLUMNS,
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )

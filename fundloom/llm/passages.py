"""Deduplicate passages across documents using sharded Aho-Corasick automata.

The passages of a large corpus do not fit in a single automaton, and scanning every document against
every shard would be quadratic, so the text is partitioned. Each word window has an *anchor*, the
minimum hash of its shorter word n-grams (winnowing; Schleimer et al., 2003). Identical windows have
the same anchor and adjacent windows usually share one, so a document splits into a few *segments*,
each of which can only match passages with the same anchor. A segment whose anchor appears in no
other document cannot match, and identical segments are scanned only once.

Each shard covers a few anchors. Its task identifies the repeated passages, compiles them into an
automaton and scans the segments with it. Hashes only generate candidate passages: the automaton
runs on the actual text to determine the occurrences and which document has the first one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fundloom.functions.once import with_optimizer_barrier
from fundloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    mix,
    owners,
    iter_chunk_slices,
    find_run_offsets,
    sliding_minimum,
    segment_sums,
    iter_text_batches,
    iter_text_slices,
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
from fundloom.llm.words import TokenizedTexts, rolling_hashes
from fundloom.operators.joins import lookup_join

# Join key shared by all copies of a segment.
_SEGMENT_KEYS = ["anchor", "digest"]
_SPANS_TYPE = "array<struct<start: long, length: long>>"
_OCCURRENCES_TYPE = "array<struct<offset: long, length: long, first_doc_id: long>>"

# Aggregate expressions for the minimum and maximum document id in a group of rows.
_DocIdBounds = tuple[Column, Column]


@dataclass(frozen=True)
class PassageDedupConfig:
    """Deduplication settings. A duplicate is an exact match of ``window_words`` consecutive words.

    The other settings only affect partitioning. Each automaton handles about ``shard_bytes`` of
    distinct segments. A skewed anchor with more than ``anchor_bytes`` of them, such as one at the
    boundary of a very common passage, is split by re-anchoring its windows on their full text.
    """

    window_words: int = 50
    shard_bytes: int = 32 << 10
    anchor_bytes: int = 256 << 10

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("window_words must be positive")


def find_passage_occurrences(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Find all occurrences in documents (``doc_id``, ``text``) of passages shared by multiple ids.

    Returns ``doc_id``, ``start`` and ``length`` in words, and ``first_doc_id``, the minimum id
    containing the passage's windows. A long shared text yields several overlapping rows that cover
    every repeated window. Rows with a null text or id are ignored; duplicate rows count once.
    """
    occurrences = _find_matching_segments(docs, repeats).select(
        "doc_id", "start", inline("found")
    )
    start = (col("start") + col("offset")).alias("start")
    return occurrences.select("doc_id", start, "length", "first_doc_id")


def remove_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a lower id.

    Preserves all rows and columns, and adds ``n_words`` (before removal), ``n_removed`` and
    ``removed``, the removed spans (``start``, ``length``) in words, overwriting any columns with
    those names. Windows are matched against the original input. Each word is removed with its
    trailing whitespace; all other characters are preserved.

    Null texts stay null. Texts shorter than a window, repeats within one document and rows with a
    null id are unchanged. Rows that share an id are not deduplicated against each other.
    """
    start = col("start")
    is_duplicate = col("doc_id") > col("first")
    partial_span = struct((start + col("taken.offset")).alias("start"), "taken.length")
    span = when(is_duplicate, struct(start, "length")).otherwise(partial_span)
    spans = (
        _find_matching_segments(docs, repeats, _mark_duplicate_spans)
        .filter(span["length"].isNotNull())
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(span).alias("spans"))
    )
    remove_udf = arrow_udf(
        _remove_spans,
        f"text string, n_words long, n_removed long, removed {_SPANS_TYPE}",
    )
    nested_df = nest_row(docs, *document_key()).join(
        spans, DOCUMENT_KEY_COLUMNS, "left"
    )
    nested_df = nested_df.select(
        "row", with_optimizer_barrier(remove_udf("row.text", "spans")).alias("cut")
    )
    return unnest_row(
        nested_df, **{name: col("cut")[name] for name in remove_udf.returnType.names}
    )


def _find_matching_segments(
    docs: DataFrame,
    repeats: PassageDedupConfig,
    reduce_matches: Callable[[DataFrame], DataFrame] = lambda matches: matches,
) -> DataFrame:
    """Return one row per segment that contains at least one repeated passage.

    Each row has the segment's ``length``, the ``first`` id with an identical segment, and its
    occurrences (``found``). ``reduce_matches`` can shrink these before the join to every copy.
    """
    window = repeats.window_words
    texts = docs.filter(col("doc_id").isNotNull()).select(
        *document_key(), col("text").cast("binary")
    )
    with scratch_tables(docs.sparkSession) as materializer:
        id_bounds = F.min("doc_id"), F.max("doc_id")
        segments = _find_shared_segments(
            texts, id_bounds, window, (window + 1) // 2, materializer
        )
        skewed_anchors = materializer(
            _find_skewed_anchors(segments, repeats.anchor_bytes)
        )
        if skewed_anchors.isEmpty():
            matches = _match_by_anchor(
                _deduplicate_segments(segments, id_bounds), repeats
            )
        else:
            regular_segments, skewed_segments = (
                _deduplicate_segments(
                    lookup_join(segments, skewed_anchors, ["anchor"], how), id_bounds
                )
                for how in ("left_anti", "left_semi")
            )
            matches = _match_by_window(
                materializer(skewed_segments), repeats, materializer
            )
            matches = matches.unionByName(_match_by_anchor(regular_segments, repeats))
        locations = segments.select(*DOCUMENT_KEY_COLUMNS, "start", *_SEGMENT_KEYS)
        return materialize(
            lookup_join(
                locations, reduce_matches(matches), _SEGMENT_KEYS, "inner"
            ).drop(*_SEGMENT_KEYS)
        )


def _match_by_anchor(
    distinct_segments: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Match passages in distinct segments, sending those with the same anchor to the same shard."""
    shards = distinct_segments.groupBy("anchor").agg(
        collect_list(struct("*")).alias("own")
    )
    return shards.select("own").mapInArrow(
        partial(_match_shards, repeats=repeats),
        f"anchor long, digest long, first long, length long, found {_OCCURRENCES_TYPE}",
    )


def _match_by_window(
    distinct_segments: DataFrame,
    repeats: PassageDedupConfig,
    materializer: Materializer,
) -> DataFrame:
    """Variant of ``_match_by_anchor`` for skewed anchors with too many segments for one shard.

    Each segment is split into subsegments anchored on a full window. Their matches are merged back
    per segment, so subsegments are never joined to the segment's copies.
    """
    window = repeats.window_words
    id_bounds = (F.min("first"), F.max("last"))
    word_count = regexp_count(col("text").cast("string"), lit(" ")).cast("long") + 1
    parent_columns = {
        "whole_anchor": "anchor",
        "whole_digest": "digest",
        "words": "length",
    }
    parents = distinct_segments.withColumnsRenamed(
        {name: f"whole_{name}" for name in _SEGMENT_KEYS}
    )
    subsegments = _find_shared_segments(
        parents.withColumn("words", word_count), id_bounds, window, window, materializer
    )
    matches = _match_by_anchor(
        _deduplicate_segments(subsegments, id_bounds), repeats
    ).select(*_SEGMENT_KEYS, "found")

    def rebase_offset(occurrence: Column) -> Column:
        return occurrence.withField("offset", col("start") + occurrence["offset"])

    return (
        lookup_join(subsegments.drop("text"), matches, _SEGMENT_KEYS, "inner")
        .groupBy(*parent_columns, "first")
        .agg(
            sort_array(flatten(collect_list(transform("found", rebase_offset)))).alias(
                "found"
            )
        )
        .withColumn("found", _merge_segment_occurrences(col("found"), window))
        .withColumnsRenamed(parent_columns)
    )


def _merge_segment_occurrences(occurrences: Column, window: int) -> Column:
    """Column equivalent of ``_merge_adjacent_occurrences`` for one segment's sorted occurrences."""

    def is_boundary(left: Column, right: Column) -> Column:
        is_adjacent = right["offset"] == left["offset"] + left["length"] - window + 1
        return ~(is_adjacent & left["first_doc_id"].eqNullSafe(right["first_doc_id"]))

    def merge_span(first: Column, last: Column) -> Column:
        return first.withField(
            "length", last["offset"] + last["length"] - first["offset"]
        )

    run_starts = F.filter(
        occurrences, lambda x, i: is_boundary(get(occurrences, i - 1), x)
    )
    run_ends = F.filter(
        occurrences, lambda x, i: is_boundary(x, get(occurrences, i + 1))
    )
    return zip_with(run_starts, run_ends, merge_span)


def _mark_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Replace ``found`` with ``taken``, the span to remove from the segment's first document.

    Later documents have the entire segment removed. All windows in a segment overlap each other,
    so any subset of them forms a single span.
    """
    duplicates = F.filter("found", lambda x: x["first_doc_id"] < col("first"))
    start = array_min(duplicates["offset"])
    end = array_max(transform(duplicates, lambda x: x["offset"] + x["length"]))
    duplicate_span = struct(start.alias("offset"), (end - start).alias("length"))
    return matches.withColumn("taken", duplicate_span).drop("found")


def _find_shared_segments(
    texts: DataFrame,
    id_bounds: _DocIdBounds,
    window: int,
    anchor_words: int,
    materializer: Materializer,
) -> DataFrame:
    """Return segments whose anchor occurs in multiple documents, with words joined by one space.

    Each input row is a ``text`` keyed by its other columns. Segments retain those key columns and
    add ``start``, their word offset in the text.
    """
    keys_df = texts.drop("text")
    key_columns = keys_df.columns
    key_schema = ", ".join(map(" ".join, keys_df.dtypes))
    spans = materializer(
        texts.mapInArrow(
            partial(_mark_segments, window=window, anchor_words=anchor_words),
            f"{key_schema}, anchor long, offset long, length long",
        )
    )
    min_id, max_id = id_bounds
    anchors = spans.groupBy("anchor").agg((min_id < max_id).alias("shared"))
    shared_spans = (
        lookup_join(spans, anchors.filter("shared"), ["anchor"], "left_semi")
        .groupBy(*key_columns)
        .agg(collect_set(struct("anchor", "offset", "length")).alias("marks"))
    )
    texts_with_spans = texts.join(shared_spans, key_columns).dropDuplicates(key_columns)
    segments = texts_with_spans.mapInArrow(
        _extract_segments, f"{key_schema}, start long, anchor long, text binary"
    )
    return materializer(
        segments.withColumns({"digest": xxhash64("text"), "bytes": F.length("text")})
    )


def _find_skewed_anchors(segments: DataFrame, max_bytes: int) -> DataFrame:
    distinct_segments = segments.select("anchor", "digest", "bytes").distinct()
    anchor_sizes = distinct_segments.groupBy("anchor").agg(F.sum("bytes").alias("load"))
    return anchor_sizes.filter(col("load") > max_bytes).select("anchor")


def _deduplicate_segments(segments: DataFrame, id_bounds: _DocIdBounds) -> DataFrame:
    """Return distinct segments with their minimum (``first``) and maximum (``last``) doc id."""
    min_id, max_id = id_bounds
    return segments.groupBy(*_SEGMENT_KEYS, "text").agg(
        min_id.alias("first"), max_id.alias("last")
    )


def _mark_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into runs of at most ``window`` consecutive windows that share an anchor."""
    for chunk in iter_text_batches(batches):
        words = TokenizedTexts(chunk["text"])
        window_starts, bounds = words.windows(window)
        ngram_hashes = mix(rolling_hashes(words.hashes, anchor_words))
        anchors = sliding_minimum(ngram_hashes, window - anchor_words + 1)[
            window_starts
        ]
        rows = owners(bounds)
        run_offsets = find_run_offsets(anchors, rows)
        starts = np.flatnonzero(
            (np.arange(len(rows)) - run_offsets[owners(run_offsets)]) % window == 0
        )
        rows = rows[starts]
        yield (
            chunk.drop_columns("text")
            .take(rows)
            .append_column("anchor", pa.array(anchors[starts].view(np.int64)))
            .append_column(
                "offset", pa.array(window_starts[starts] - words.bounds[rows])
            )
            .append_column(
                "length",
                pa.array(np.diff(starts, append=len(window_starts)) + window - 1),
            )
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_batches(batches, 256 << 10):
        spans = chunk["marks"].flatten()
        rows = pc.list_parent_indices(chunk["marks"])
        words = [text.split() for text in chunk["text"].to_pylist()]
        starts = spans.field("offset")
        ends = pc.add(spans.field("offset"), spans.field("length"))
        locations = zip(rows.to_pylist(), starts.to_pylist(), ends.to_pylist())
        texts = [b" ".join(words[row][start:end]) for row, start, end in locations]
        yield (
            chunk.drop_columns(["text", "marks"])
            .take(rows)
            .append_column("start", starts)
            .append_column("anchor", spans.field("anchor"))
            .append_column("text", pa.array(texts, pa.binary()))
        )


def _match_shards(
    batches: Iterator[pa.RecordBatch], repeats: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor_groups = batch["own"]
        lengths = pc.binary_length(anchor_groups.flatten().field("text")).to_numpy()
        anchor_sizes = segment_sums(
            lengths, lengths_to_offsets(anchor_groups.value_lengths().to_numpy())
        )
        for shard_slice in iter_chunk_slices(anchor_sizes, repeats.shard_bytes):
            shard = pa.RecordBatch.from_struct_array(
                anchor_groups[shard_slice].flatten()
            )
            occurrences = _locate_passages(
                _find_repeated_passages(shard, repeats.window_words), shard
            )
            if occurrences:
                rows, *columns = _merge_adjacent_occurrences(
                    occurrences, repeats.window_words
                )
                bounds = find_run_offsets(rows)
                matched = shard.take(rows[bounds[:-1]])
                space_counts = pc.count_substring(matched["text"], " ").cast(pa.int64())
                occurrence_structs = pa.StructArray.from_arrays(
                    columns, ["offset", "length", "first_doc_id"]
                )
                yield (
                    matched.select(["anchor", "digest", "first"])
                    .append_column("length", pc.add(space_counts, 1))
                    .append_column("found", to_list_array(occurrence_structs, bounds))
                )


def _find_repeated_passages(shard: pa.RecordBatch, window: int) -> list[bytes]:
    """Find windows shared across documents, merging those that always co-occur into passages."""
    words = TokenizedTexts(shard["text"])
    window_starts, bounds = words.windows(window)
    rows = owners(bounds)
    hashes = rolling_hashes(words.hashes, window)[window_starts]
    order = np.argsort(hashes)
    group_offsets = find_run_offsets(hashes[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = owners(group_offsets)

    def reduce_by_group(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[order], group_offsets[:-1])[group_ids]

    min_doc_ids = reduce_by_group(np.minimum, shard["first"].to_numpy()[rows])
    is_repeated = min_doc_ids < reduce_by_group(
        np.maximum, shard["last"].to_numpy()[rows]
    )
    prev_ids = np.where(run_start_mask(rows), -1, np.roll(group_ids, 1))
    counts = np.diff(group_offsets)
    same_predecessor = reduce_by_group(np.minimum, prev_ids) == reduce_by_group(
        np.maximum, prev_ids
    )
    first_windows = np.flatnonzero(
        ~same_predecessor | (prev_ids < 0) | (counts[prev_ids] != counts[group_ids])
    )
    last_windows = np.append(first_windows[1:], len(group_ids)) - 1
    selected = is_repeated[first_windows] & (
        order[group_offsets[group_ids[first_windows]]] == first_windows
    )
    starts = words.starts[window_starts[first_windows[selected]]]
    ends = words.ends[window_starts[last_windows[selected]] + window - 1]
    data = words.data.tobytes()
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _locate_passages(
    passages: list[bytes], shard: pa.RecordBatch
) -> list[tuple[int, int, int, int]]:
    """Return (segment row, word offset, word count, passage's first doc id) for each occurrence."""
    if not passages:
        return []
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(_pad_with_spaces(passage), passage_id)
    automaton.make_automaton()
    locations_by_passage = defaultdict(list)
    for row, text in enumerate(shard["text"].to_pylist()):
        for end, passage_id in automaton.iter(_pad_with_spaces(text)):
            locations_by_passage[passage_id].append(
                (row, text.count(b" ", 0, end - len(passages[passage_id]) - 1))
            )
    first_ids = shard["first"].to_pylist()
    occurrences = []
    for passage_id, locations in locations_by_passage.items():
        length, first_id = passages[passage_id].count(b" ") + 1, min(
            first_ids[row] for row, _ in locations
        )
        occurrences += [(row, offset, length, first_id) for row, offset in locations]
    return occurrences


def _merge_adjacent_occurrences(
    occurrences: list[tuple[int, int, int, int]], window: int
) -> list[np.ndarray]:
    """Merge occurrences with consecutive windows and the same first id, returning column arrays.

    In periodic text every window is a passage, and each would otherwise add a row per segment copy.
    """
    rows, offsets, lengths, first_ids = np.array(sorted(occurrences), np.int64).T
    ends = offsets + lengths
    run_starts = np.flatnonzero(
        run_start_mask(rows, first_ids) | (offsets != np.roll(ends, 1) - window + 1)
    )
    merged_lengths = np.maximum.reduceat(ends, run_starts) - offsets[run_starts]
    return [
        rows[run_starts],
        offsets[run_starts],
        merged_lengths,
        first_ids[run_starts],
    ]


def _pad_with_spaces(text: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {text.decode('latin-1')} "


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[chunk], spans[chunk])
            for chunk in iter_text_slices(texts)
        ]
    )


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts)
    flat_spans = spans.flatten()
    starts = (
        words.bounds[pc.list_parent_indices(spans).to_numpy()]
        + flat_spans.field("start").to_numpy()
    )
    coverage_deltas = np.zeros(words.bounds[-1] + 1, np.int64)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, starts + flat_spans.field("length").to_numpy(), -1)
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    rows = owners(words.bounds)
    runs = find_run_offsets(is_removed, rows)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    rows = rows[starts]

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.byte_bounds[1:] - 1] = False
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[ends], words.byte_bounds[rows + 1]
    )
    for start, stop in zip(words.starts[starts].tolist(), byte_ends.tolist()):
        keep_mask[start:stop] = False
    buffers = map(
        pa.py_buffer,
        (
            lengths_to_offsets(segment_sums(keep_mask, words.byte_bounds)),
            words.data[keep_mask],
        ),
    )
    cleaned_texts = pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(
        texts.type
    )
    removed_spans = pc.make_struct(
        starts - words.bounds[rows], ends - starts, field_names=["start", "length"]
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, texts),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(segment_sums(is_removed, words.bounds)),
        "removed": to_list_array(
            removed_spans, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))

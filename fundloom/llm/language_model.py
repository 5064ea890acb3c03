"""Train a sharded trigram language model that scales with its corpus, and score texts with it.

Tokens are a text's words, with A-Z lowercased and compared by 64-bit hash, plus one end token.
The model is stored in a folder:

- ``counts``: a table of exact token counts. Every token seen more than once has its own id in the
  n-grams, with no limit on the number of ids. The rest share the id ``RARE``, from which the model
  learns where unseen words occur, and split its probability according to their exact counts.
- ``vocabulary``: the most frequent tokens, whose ids tasks look up locally. Ids of the remaining
  (tail) tokens come from a join with ``counts``; only trigrams containing them depend on that join.
- ``shard-N``: Elias-Fano tries, partitioned by the word preceding the predicted word. A word too
  frequent for one shard is further split by the predicted word, so a bigram is co-located with all
  trigrams that end in it. Its context totals are aggregated across those shards, and each context
  has one owner shard, which supplies its backoff weight.

No task loads the whole model. Trigrams are shuffled to their shard, and the partial scores are then
aggregated per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fundloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    mix,
    owners,
    iter_chunk_slices,
    concat_ranges,
    sliding_minimum,
    segment_sums,
    iter_text_batches,
)
from fundloom.llm.frames import (
    Materializer,
    nest_row_except,
    scratch_tables,
    materialize,
    unnest_row,
)
from fundloom.llm.ngram_trie import (
    LOG_UNIT,
    NO_WORD,
    NgramCounts,
    Trie,
    build_trie,
    distinct,
    map_arrays,
    save_arrays,
    trigram_keys,
)
from fundloom.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    sum_by_key,
    unpack_all,
    totals,
    unpack_chunks,
    pack_columns,
)
from fundloom.llm.words import TokenizedTexts
from fundloom.operators.joins import lookup_join

START = NO_WORD + 1
RARE = NO_WORD + 2
FIRST_WORD = NO_WORD + 3

_END_HASH = 0
_MIN_WORD_COUNT = 2
_TOKENS_PER_BUCKET = 1 << 14
_CHUNK_BYTES, _CHUNK_TOKENS = 4 << 20, 1 << 19
_TEXTS_PER_AGGREGATION = 500_000
# A packed block holds "trigrams" with counts, "contexts" with statistics, or a written shard's "size".
_SHARD_COUNTS_SCHEMA = f"{PACKED_BLOCK_SCHEMA}, content string"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Smoothing parameters and size limits for the model's files.

    ``added_count`` is added to the count of every token and of one unknown token. ``discount`` is
    subtracted from every bigram and trigram count. A shard covers about ``shard_tokens`` training
    tokens, and the vocabulary file holds up to ``vocabulary_size`` tokens. Neither size affects
    the counts.
    """

    added_count: float = 0.1
    discount: float = 0.9
    min_trigram_count: int = 2
    vocabulary_size: int = (1 << 20) - FIRST_WORD
    shard_tokens: int = 1 << 19

    def __post_init__(self) -> None:
        if self.added_count <= 0 or not 0 < self.discount < 1:
            raise ValueError(
                "added_count must be positive and discount between 0 and 1"
            )


def train_language_model(
    docs: DataFrame, folder: str, smoothing: LanguageModelConfig = LanguageModelConfig()
) -> None:
    """Count all tokens, bigrams and trigrams of ``text`` and write the model to a new folder.

    Null texts are treated as empty, and duplicate rows are each counted. With empty input, every
    token gets probability 1. The ``shards`` table is written last and lists each shard's size.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    with scratch_tables(spark) as persist:
        partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
        token_counts = persist(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        split_word_shards = _write_vocabulary(token_counts, folder, smoothing)
        with scratch_tables(spark) as persist_temp:
            encoded = _encode_texts(texts, folder, persist_temp)
            tokens_with_ids = spark.read.parquet(f"{folder}/counts").where(
                col("id").isNotNull()
            )
            id_lists = _build_id_lists(
                encoded, _lookup_rare_tokens(encoded, tokens_with_ids, folder)
            )
            trigrams = id_lists.mapInArrow(
                partial(_count_trigrams, folder=folder), PACKED_BLOCK_SCHEMA
            )
            shard_counts = persist(
                _aggregate_shard_counts(trigrams, folder, smoothing, split_word_shards)
            )
        shared_contexts = _aggregate_shared_contexts(
            shard_counts.where("content = 'contexts'"), folder
        )
        _write_shards(
            shard_counts.where("content != 'contexts'").union(shared_contexts),
            folder,
            smoothing,
        )


def score_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Replace each row's ``text`` with its scores under the model stored in ``folder``.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigram log10 probability), ``score`` (log10 probability under the full model) and
    ``perplexity``, overwriting columns with those names. A null or empty text consists of only the
    end token. Rows are scored independently, so ids may be null or duplicated.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(folder)
    with scratch_tables(spark) as persist:
        encoded = _encode_texts(docs, folder, persist)
        enriched = persist(
            _lookup_rare_tokens(encoded, spark.read.parquet(f"{folder}/counts"), folder)
        )
        ngram_scores = _score_ngrams(encoded, enriched, folder)
        scores = materialize(
            enriched.drop("excerpt", "tail").join(ngram_scores, "text_no")
        )
    score = col("ngram_score") + col("rare_score")
    return unnest_row(
        scores,
        n_tokens=col("n_tokens"),
        n_known=col("n_tokens") - col("n_unknown"),
        train_tokens=lit(vocabulary.train_tokens).cast("long"),
        base_score=col("class_score") + col("tail_score") + col("rare_score"),
        score=score,
        perplexity=F.pow(10.0, -score / col("n_tokens")),
    )


class _RunLengthLookup:
    """A run-length encoded lookup by word id, with one value per run of ids with the same count."""

    def __init__(self, arrays: Mapping[str, np.ndarray], values: np.ndarray) -> None:
        self._runs = arrays["runs"]
        self._first_ids = arrays["first_ids"]
        self._values = values

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        runs = self._runs.take(ids, mode="clip")
        tail_indices = np.flatnonzero(ids >= len(self._runs))
        runs[tail_indices] = (
            np.searchsorted(self._first_ids, ids[tail_indices], "right") - 1
        )
        return self._values[runs]


class Vocabulary:
    """A memory-mapped lookup of frequent tokens' ids and of every id's probability and shards.

    Ids are assigned by descending count, so an id determines its count and all derived values.
    """

    def __init__(self, folder: str) -> None:
        self._arrays = map_arrays(f"{folder}/vocabulary")
        self._runs = _RunLengthLookup(
            self._arrays, np.arange(len(self._arrays["first_ids"]))
        )
        self.probabilities = _RunLengthLookup(
            self._arrays, self._arrays["probabilities"]
        )
        self.train_tokens, self.shards, self._shard_tokens = self._arrays[
            "sizes"
        ].tolist()
        self.added_count, self.rare_count = self._arrays["smoothing"].tolist()
        self.first_tail_id = FIRST_WORD + len(self._arrays["tokens"])

    @cached_property
    def _positions(self) -> pd.Index:
        return pd.Index(self._arrays["tokens"])

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's id, or ``RARE`` if it is not in the vocabulary file."""
        positions = self._positions.get_indexer(tokens)
        return np.where(positions < 0, RARE, positions + FIRST_WORD)

    def parts_of(self, prev_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards storing each word's continuations."""
        runs = self._runs[prev_ids]
        token_offsets = (
            self._arrays["offsets"][runs] + prev_ids * self._arrays["loads"][runs]
        )
        return token_offsets // self._shard_tokens, self._arrays["parts"][runs]

    def shards_of(self, prev_ids: np.ndarray, secondary_keys: np.ndarray) -> np.ndarray:
        """Return a trigram's shard given its last word, or a context's owner shard given its first."""
        shards, n_shards = self.parts_of(prev_ids)
        split_indices = np.flatnonzero(n_shards > 1)
        shards[split_indices] += (
            mix(secondary_keys[split_indices]) >> np.uint64(33)
        ).astype(np.int64) % n_shards[split_indices]
        return shards


def _write_vocabulary(
    token_counts: DataFrame, folder: str, smoothing: LanguageModelConfig
) -> range:
    """Write the table of token counts and ids, and the vocabulary file.

    N tokens have at most sqrt(2N) distinct counts, so the count histogram is small enough to
    collect. Returns the shards that may hold part of a word split across shards.
    """
    count_histogram = sorted(
        token_counts.groupBy("count").agg(count("*")).collect(), reverse=True
    )
    frequencies, n_types = np.array(count_histogram, np.int64).reshape(-1, 2).T
    is_repeated = frequencies >= _MIN_WORD_COUNT
    word_frequencies = frequencies[is_repeated]
    n_words = n_types[is_repeated]
    _assign_token_ids(token_counts, word_frequencies, n_words).write.parquet(
        f"{folder}/counts"
    )
    token_counts = token_counts.sparkSession.read.parquet(f"{folder}/counts")
    frequent_tokens = token_counts.where(
        col("id") < FIRST_WORD + smoothing.vocabulary_size
    ).drop("count")
    tokens = frequent_tokens.toArrow().sort_by("id")["token"].to_numpy()
    n_texts = sum(
        row["count"] for row in token_counts.where(col("token") == _END_HASH).collect()
    )

    total_tokens = int(frequencies @ n_types)
    run_frequencies = np.concatenate(
        [[0, n_texts, total_tokens - word_frequencies @ n_words], word_frequencies]
    )
    rare_count = run_frequencies[RARE] + smoothing.added_count * (
        n_types[~is_repeated].sum() + 1
    )
    smoothed_counts = np.concatenate(
        [[0, 0, rare_count], word_frequencies + smoothing.added_count]
    )
    run_lengths = np.concatenate([[1] * FIRST_WORD, n_words])
    first_ids = lengths_to_offsets(run_lengths)[:-1]
    token_offsets = lengths_to_offsets(run_frequencies * run_lengths)
    runs = np.searchsorted(first_ids, np.arange(FIRST_WORD + len(tokens)), "right") - 1
    shards_per_word = np.maximum(-(-run_frequencies // smoothing.shard_tokens), 1)
    shard_ends = (
        token_offsets[1:] - run_frequencies
    ) // smoothing.shard_tokens + shards_per_word
    save_arrays(
        f"{folder}/vocabulary",
        {
            "tokens": tokens,
            "runs": runs,
            "first_ids": first_ids,
            "probabilities": smoothed_counts / (smoothed_counts @ run_lengths),
            "loads": run_frequencies,
            "offsets": token_offsets[:-1] - first_ids * run_frequencies,
            "parts": shards_per_word,
            "sizes": np.array([total_tokens, shard_ends.max(), smoothing.shard_tokens]),
            "smoothing": np.array([smoothing.added_count, rare_count]),
        },
    )
    return range(shard_ends[shards_per_word > 1].max(initial=0))


def _assign_token_ids(
    token_counts: DataFrame, frequencies: np.ndarray, words: np.ndarray
) -> DataFrame:
    """Assign ids to repeated tokens in order of descending count.

    ``words[i]`` is the number of tokens with count ``frequencies[i]``. Tokens with the same count
    are split into buckets so that no single task has to number them all.
    """
    spark = token_counts.sparkSession
    bucket_counts = spark.createDataFrame(
        pa.table({"count": frequencies, "lots": -(-words // _TOKENS_PER_BUCKET)})
    )
    bucketed_tokens = token_counts.join(broadcast(bucket_counts), "count").withColumn(
        "lot", pmod("token", "lots")
    )
    bucket_sizes = (
        bucketed_tokens.groupBy("count", "lot").agg(count("*").alias("size")).toArrow()
    )
    bucket_sizes = bucket_sizes.sort_by([("count", "descending"), ("lot", "ascending")])
    first_ids = pa.array(
        FIRST_WORD + lengths_to_offsets(bucket_sizes["size"].to_numpy())[:-1]
    )
    bucket_offsets = spark.createDataFrame(
        bucket_sizes.append_column("first_id", first_ids)
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("first_id").orderBy("token")) - 1
    )
    return (
        bucketed_tokens.join(broadcast(bucket_offsets), ["count", "lot"])
        .select("token", "count", (col("first_id") + index_in_bucket).alias("id"))
        .unionByName(
            token_counts.where(col("count") < _MIN_WORD_COUNT), allowMissingColumns=True
        )
    )


def _encode_texts(docs: DataFrame, folder: str, persist: Materializer) -> DataFrame:
    """Encode each text using only the vocabulary file, and assign it a unique ``text_no``.

    ``ids`` and ``class_score`` treat out-of-vocabulary (OOV) tokens, those not in the file, as
    ``RARE``. ``others`` lists those tokens, and ``excerpt`` has the ids within two positions of one.
    """
    rows = nest_row_except(docs, "text")
    encoded_fields_ddl = "ids array<int>, excerpt array<int>, others array<long>, n_tokens long, class_score double"
    schema = StructType([rows.schema["row"], *StructType.fromDDL(encoded_fields_ddl)])
    encoded = rows.mapInArrow(partial(_encode, folder=folder), schema)
    return persist(encoded.withColumn("text_no", monotonically_increasing_id()))


def _lookup_rare_tokens(
    encoded: DataFrame, token_counts: DataFrame, folder: str
) -> DataFrame:
    """Enrich encoded texts by joining their OOV tokens with ``token_counts``.

    Drops ``ids`` and ``others``. ``tail`` holds the resolved ids with their positions in
    ``others``. The tokens' log10 probabilities within the ``RARE`` class are summed into
    ``tail_score`` if they have their own id, and into ``rare_score`` otherwise.
    """
    vocabulary = Vocabulary(folder)
    smoothed_count = coalesce("count", lit(0)) + vocabulary.added_count
    in_class_log_prob = log10(smoothed_count / vocabulary.rare_count)
    has_id = col("id").isNotNull()
    oov_counts = token_counts.where(~has_id | (col("id") >= vocabulary.first_tail_id))
    oov_tokens = encoded.select("text_no", posexplode("others").alias("place", "token"))
    oov_stats = (
        lookup_join(oov_tokens, oov_counts, ["token"])
        .groupBy("text_no")
        .agg(
            count_if(col("count").isNull()).alias("n_unknown"),
            F.sum(when(has_id, in_class_log_prob)).alias("tail_score"),
            F.sum(when(~has_id, in_class_log_prob)).alias("rare_score"),
            collect_list(when(has_id, struct("place", "id"))).alias("tail"),
        )
    )
    return (
        encoded.drop("ids", "others")
        .join(oov_stats, "text_no", "left")
        .fillna({"n_unknown": 0, "tail_score": 0.0, "rare_score": 0.0})
    )


def _build_id_lists(encoded: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build the input of ``_iter_trigram_chunks``: the full texts, unshuffled, and their excerpts."""
    excerpts = enriched.where(col("tail").isNotNull())
    return (
        encoded.select("text_no", "ids", lit(False), F.array(), F.array())
        .union(
            excerpts.select("text_no", "excerpt", lit(True), "tail.place", "tail.id")
        )
        .toDF("text_no", "ids", "is_excerpt", "tail_places", "tail_ids")
    )


def _aggregate_shard_counts(
    trigrams: DataFrame,
    folder: str,
    smoothing: LanguageModelConfig,
    split_word_shards: range,
) -> DataFrame:
    """Sum trigram counts per shard and route split words' context statistics to their owner shards.

    A shard outside ``split_word_shards`` is already complete, so it is written immediately and
    only its size is emitted.
    """

    def aggregate_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        vocabulary = Vocabulary(folder)
        columns = totals(batches, 4)
        if shard not in split_word_shards:
            shard_size = _write_trie(columns, folder, shard, smoothing)
            yield _add_content_tag(pack_columns(np.array([shard]), *shard_size), "size")
            return
        yield _add_content_tag(
            pack_columns(np.full(len(columns[0]), shard), *columns), "trigrams"
        )
        is_split = vocabulary.parts_of(columns[0])[1] > 1
        prev_ids, prev2_ids, word_ids, counts = (column[is_split] for column in columns)
        ngram_counts = NgramCounts(
            trigram_keys(prev2_ids, prev_ids, word_ids),
            counts,
            smoothing.min_trigram_count,
        )
        prev_ids = ngram_counts.contexts["previous"]
        prev2_ids = ngram_counts.contexts["older"]
        owner_shards = vocabulary.shards_of(prev_ids, prev2_ids)
        source_shards = np.full(len(prev2_ids), shard)
        yield _add_content_tag(
            pack_columns(
                owner_shards, prev_ids, prev2_ids, source_shards, *ngram_counts.tallies
            ),
            "contexts",
        )

    return trigrams.groupBy("address").applyInArrow(
        aggregate_shard, _SHARD_COUNTS_SCHEMA
    )


def _aggregate_shared_contexts(partial_stats: DataFrame, folder: str) -> DataFrame:
    """Sum each context's statistics and route them to its owner and the shards storing its n-grams.

    Totals of a single-word context go to all of that word's shards, since any of them may be
    queried for an unseen bigram.
    """

    def merge_context_stats(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        prev_ids, prev2_ids, source_shards, *stats = unpack_all(batches, 6)
        contexts, context_indices = distinct(trigram_keys(prev2_ids, prev_ids, NO_WORD))
        context_totals = [sum_by_key(context_indices, stat)[1] for stat in stats]
        has_ngrams = stats[-1] > 0
        nonempty_indices = np.flatnonzero(context_totals[-1])
        unigram_indices = np.flatnonzero(contexts["older"] == NO_WORD)
        first_shards, n_shards = Vocabulary(folder).parts_of(
            contexts["previous"][unigram_indices]
        )
        for target_shards, indices in (
            (source_shards[has_ngrams], context_indices[has_ngrams]),
            (np.full(len(nonempty_indices), key[0].as_py()), nonempty_indices),
            (
                concat_ranges(first_shards, n_shards),
                np.repeat(unigram_indices, n_shards),
            ),
        ):
            columns = (
                column[indices]
                for column in (contexts["previous"], contexts["older"], *context_totals)
            )
            yield _add_content_tag(pack_columns(target_shards, *columns), "contexts")

    return partial_stats.groupBy("address").applyInArrow(
        merge_context_stats, _SHARD_COUNTS_SCHEMA
    )


def _write_shards(
    counted: DataFrame, folder: str, smoothing: LanguageModelConfig
) -> None:
    def write_shard(key: tuple, blocks: pa.Table) -> pa.Table:
        def unpack_content(content: str, n_columns: int) -> np.ndarray:
            return unpack_all(
                blocks.filter(pc.field("content") == content).to_batches(), n_columns
            )

        shard = key[0].as_py()
        shard_size = unpack_content("size", 2)
        if not shard_size.size:
            prev_ids, prev2_ids, *stats = unpack_content("contexts", 5)
            shared_contexts = trigram_keys(prev2_ids, prev_ids, NO_WORD), np.stack(
                stats
            )
            shard_size = _write_trie(
                unpack_content("trigrams", 4), folder, shard, smoothing, shared_contexts
            )
        return pa.table([[shard], *shard_size], ["shard", "ngrams", "bytes"])

    all_shards = counted.sparkSession.range(Vocabulary(folder).shards).toDF("address")
    (
        counted.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("address")
        .applyInArrow(write_shard, "shard long, ngrams long, bytes long")
        .write.parquet(f"{folder}/shards")
    )


def _write_trie(
    trigrams: Iterable[np.ndarray],
    folder: str,
    shard: int,
    smoothing: LanguageModelConfig,
    shared_contexts: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Write one shard's trie and return its n-gram count and byte size as two single-row columns."""
    prev_ids, prev2_ids, word_ids, counts = trigrams
    trie = build_trie(
        trigram_keys(prev2_ids, prev_ids, word_ids),
        counts,
        Vocabulary(folder).probabilities,
        smoothing.discount,
        smoothing.min_trigram_count,
        shared_contexts,
    )
    save_arrays(f"{folder}/shard-{shard}", trie)
    size_bytes = sum(array.nbytes for array in trie.values())
    return np.array([[len(trie["probability_codes"])], [size_bytes]])


def _add_content_tag(blocks: pa.RecordBatch, content: str) -> pa.RecordBatch:
    return blocks.append_column("content", pa.repeat(content, len(blocks)))


def _score_ngrams(encoded: DataFrame, enriched: DataFrame, folder: str) -> DataFrame:
    """Compute the log10 probability of each text's word ids.

    A shard that does not own a trigram's context excludes the backoff weight from its score. The
    owner shard adds it through a separate query with ``NO_WORD`` as the last word.
    """
    shuffle_partitions = int(
        encoded.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = max(shuffle_partitions, encoded.count() // _TEXTS_PER_AGGREGATION)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(folder)
        for text_ids, prev_ids, prev2_ids, word_ids in _iter_trigram_chunks(batches):
            shards, owner_shards = (
                vocabulary.shards_of(prev_ids, keys) for keys in (word_ids, prev2_ids)
            )
            yield pack_columns(shards, prev_ids, prev2_ids, word_ids, text_ids)
            remote_rows = np.flatnonzero(owner_shards != shards)
            sentinel_ids = np.full(len(remote_rows), NO_WORD)
            yield pack_columns(
                owner_shards[remote_rows],
                prev_ids[remote_rows],
                prev2_ids[remote_rows],
                sentinel_ids,
                text_ids[remote_rows],
            )

    def score_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(folder)
        for shard, (prev_ids, prev2_ids, word_ids, text_ids) in unpack_chunks(
            batches, 4
        ):
            trie = Trie(map_arrays(f"{folder}/shard-{shard}"), vocabulary.probabilities)
            log_probs = np.zeros(len(word_ids), np.int64)
            is_trigram = word_ids != NO_WORD
            log_probs[is_trigram] = trie.log_probabilities(
                trigram_keys(prev2_ids, prev_ids, word_ids).compress(is_trigram)
            )
            log_probs[~is_trigram] = trie.log_backoffs(
                prev2_ids[~is_trigram], prev_ids[~is_trigram]
            )
            is_remote = vocabulary.shards_of(prev_ids, prev2_ids) != shard
            log_probs[is_remote] -= trie.log_backoffs(
                prev2_ids[is_remote], prev_ids[is_remote]
            )
            text_ids, scores = sum_by_key(text_ids, log_probs)
            yield pack_columns(
                (mix(text_ids) % np.uint64(n_buckets)).astype(np.int64),
                text_ids,
                scores,
            )

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, scores = totals(batches, 2)
        yield pa.record_batch({"text_no": text_ids, "ngram_score": scores * LOG_UNIT})

    return (
        _build_id_lists(encoded, enriched)
        .mapInArrow(route_queries, PACKED_BLOCK_SCHEMA)
        .hint("rebalance", "address")
        .sortWithinPartitions("address")
        .mapInArrow(score_queries, PACKED_BLOCK_SCHEMA)
        .groupBy("address")
        .applyInArrow(sum_scores, "text_no long, ngram_score double")
    )


def _iter_trigram_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield trigram chunks from ``_build_id_lists`` rows, as ``text_no`` and three word id arrays.

    Trigrams containing an OOV token come from the excerpt, with the resolved tail ids filled in.
    All others come from the full text.
    """
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch["ids"].value_lengths().to_numpy(), _CHUNK_TOKENS
        ):
            chunk = batch[chunk_slice]
            ids, offsets = from_list_array(chunk["ids"])
            lengths = np.diff(offsets)
            is_excerpt = np.asarray(chunk["is_excerpt"])
            has_oov = np.any(
                [column == RARE for column in _extract_trigrams(ids, offsets)], axis=0
            )
            output_mask = has_oov == np.repeat(is_excerpt, lengths)

            ids, oov_indices = ids.astype(np.int64), np.flatnonzero(ids == RARE)
            tail_positions, tail_offsets = from_list_array(chunk["tail_places"])
            oov_starts = np.searchsorted(oov_indices, offsets)[owners(tail_offsets)]
            ids[oov_indices[oov_starts + tail_positions]] = from_list_array(
                chunk["tail_ids"]
            )[0]
            text_ids = np.repeat(chunk["text_no"].to_numpy(), lengths)[output_mask]
            yield [
                text_ids,
                *(column[output_mask] for column in _extract_trigrams(ids, offsets)),
            ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, lower=True)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_HASH)
    return tokens, lengths_to_offsets(words.counts + 1)


def _extract_trigrams(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids at positions i-1, i-2 and i for each word, padding each text with ``START``."""
    prev_ids = np.roll(ids, 1)
    prev_ids[offsets[:-1]] = START
    prev2_ids = np.roll(prev_ids, 1)
    prev2_ids[offsets[:-1]] = START
    return prev_ids, prev2_ids, ids


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_batches(batches, _CHUNK_BYTES):
        tokens, counts = np.unique(_tokenize(chunk["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens, "count": counts})


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(folder)
    for text_ids, *trigrams in _iter_trigram_chunks(batches):
        prev_ids, prev2_ids, word_ids, counts = sum_by_key(
            *trigrams, np.ones_like(text_ids)
        )
        yield pack_columns(
            vocabulary.shards_of(prev_ids, word_ids),
            prev_ids,
            prev2_ids,
            word_ids,
            counts,
        )


def _encode(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(folder)
    for chunk in iter_text_batches(batches):
        tokens, offsets = _tokenize(chunk["text"])
        ids = vocabulary.ids(tokens)
        oov_indices = np.flatnonzero(ids == RARE)
        excerpt_indices = np.flatnonzero(
            ~sliding_minimum(np.pad(ids != RARE, 2, constant_values=True), 5)
        )
        yield pa.record_batch(
            {
                "row": chunk["row"],
                "ids": to_list_array(ids.astype(np.int32), offsets),
                "excerpt": to_list_array(
                    ids[excerpt_indices].astype(np.int32),
                    np.searchsorted(excerpt_indices, offsets),
                ),
                "others": to_list_array(
                    tokens[oov_indices], np.searchsorted(oov_indices, offsets)
                ),
                "n_tokens": np.diff(offsets),
                "class_score": segment_sums(
                    np.log10(vocabulary.probabilities[ids]), offsets
                ),
            }
        )

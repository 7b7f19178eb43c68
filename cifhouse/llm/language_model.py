"""Score documents with a neural language model trained on the same corpus.

A token's probability is the probability of its class given the preceding tokens (see `log_bilinear`), times its
probability within that class, based on exact corpus counts (see `lexicon`). The most frequent words each get their
own class, and the rest are grouped by suffix. This keeps the network size fixed without truncating the vocabulary.
In every context, the probabilities of all known tokens plus one unknown word per suffix class sum to 1.

Each task trains a model replica on its own partition, and Spark averages the replicas after each phase.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifhouse.llm import blocks
from cifhouse.llm.arrays import (
    find,
    from_binary,
    list_sums,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)
from cifhouse.llm.columns import flatten_struct
from cifhouse.llm.lexicon import BLOCK_BYTES, Assembler, EncodedCorpus
from cifhouse.llm.log_bilinear import END, ModelSettings, Network
from cifhouse.llm.words import hash_slices, split_words
from cifhouse.operators.grouping import aggregate
from cifhouse.runtime.scratch import Scratch

DEFAULT_SETTINGS = ModelSettings()

# Inclusive range of hash buckets (out of 16) that each phase of an epoch trains on. Early phases are short so that
# the replicas share an embedding space before they train independently for longer.
_TRAINING_PHASES = ((0, 0), (1, 3), (4, 15))
_VOCAB_ENTRY_DTYPE = np.dtype([("count", "i8"), ("symbol", "i4")])


def score_documents(
    documents: DataFrame,
    held_out: Column,
    settings: ModelSettings = DEFAULT_SETTINGS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `held_out` is false or null, then score every document.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token; a null or empty text has only the
    end-of-text token. The output drops `text` and adds these columns, overwriting any with the same names:

    - `held_out`: whether the document was excluded from training.
    - `n_tokens`, `n_known`: the document's token count, and how many of those tokens occur in the training set.
    - `train_tokens`: the total number of training tokens.
    - `score`: the model's log10 probability of the whole text.
    - `base_score`: the same under a unigram baseline with add-one smoothing and one unknown word.

    Returns one row per input row. Duplicate rows are not deduplicated for training. If the training set is empty,
    all classes are equally likely. `score` depends on the partitioning, so it may vary slightly between runs.
    """
    spark = documents.sparkSession
    passthrough = F.expr("struct(* EXCEPT (text)) AS given")
    flagged = documents.select(
        "text", passthrough, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    with Scratch(spark, "lexicon") as scratch:
        corpus = EncodedCorpus.store(
            flagged, _tokenize, scratch, block_bytes, uncounted="held_out"
        )
        vocabulary = _Vocabulary.of(
            scratch.store(_build_vocabulary(corpus, settings)), settings
        )
        tokenized = Scratch(spark, "tokens").store(
            _with_symbols_and_log_counts(corpus, vocabulary),
            **blocks.LARGE_VALUE_WRITE_OPTIONS,
        )
    network = Network.untrained(
        settings, vocabulary.class_of, vocabulary.masses / vocabulary.masses.sum()
    )
    for epoch in range(settings.epochs):
        for first_bucket, last_bucket in _TRAINING_PHASES:
            phase_docs = tokenized.filter(
                f"NOT held_out AND pmod(xxhash64(symbols, {epoch}), 16) BETWEEN {first_bucket} AND {last_bucket}"
            )
            network = _train_and_average(
                network,
                phase_docs.select("symbols"),
                (settings.seed, epoch, first_bucket),
            )
    log_class_counts = np.log(vocabulary.masses)[vocabulary.class_of]

    @F.arrow_udf("double")
    def sum_log_class_terms(packed_symbols: pa.Array) -> pa.Array:
        sums = np.empty(len(packed_symbols))
        for row_slice in blocks.iter_slices(packed_symbols):
            symbols, offsets = from_binary(packed_symbols[row_slice], np.int32)
            sums[row_slice] = list_sums(
                network.log_probabilities(symbols, offsets) - log_class_counts[symbols],
                offsets,
            )
        return pa.array(sums / np.log(10))

    smoothed_total = vocabulary.tokens + vocabulary.size + 1
    score_columns = {
        **{name: F.col(name) for name in ("held_out", "n_tokens", "n_known")},
        "train_tokens": F.lit(vocabulary.tokens).cast("long"),
        "base_score": F.expr(f"log_counts - n_tokens * log10({smoothed_total}L)"),
        "score": F.col("log_counts") + sum_log_class_terms("symbols"),
    }
    return flatten_struct(tokenized.withColumns(score_columns), "given", *score_columns)


@dataclass(frozen=True)
class _Vocabulary:
    """Training vocabulary statistics needed by the network. Memory use is bounded by the settings alone.

    Symbols and classes share one numbering: end-of-text, the suffix classes, then frequent words by descending count.

    Attributes:
        tokens: Total number of training tokens.
        size: Number of distinct training tokens.
        endings: Number of suffix classes.
        hashes: Sorted hashes of the words that have their own symbol.
        symbols: Symbol for each entry in `hashes`.
        class_of: Class of each symbol.
        masses: Sum of `count + 1` over the words in each class, including one unknown word per suffix class.
    """

    tokens: int
    size: int
    endings: int
    hashes: np.ndarray
    symbols: np.ndarray
    class_of: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(cls, token_counts: DataFrame, settings: ModelSettings) -> "_Vocabulary":
        suffix_totals = aggregate(
            token_counts, ["ending"], "sum(count) AS tokens", "count(*) AS words"
        ).collect()
        top_words = (
            token_counts.filter(f"ending != {END}")
            .orderBy(F.desc("count"), "hash")
            .limit(settings.context_words)
        )
        with Scratch(token_counts.sparkSession, "common-words") as scratch:
            hashes, suffix_ids, word_counts = (
                np.array(scratch.store(top_words).collect(), np.int64).reshape(-1, 3).T
            )

        first_word_symbol = settings.endings + 1
        predicted_words = slice(settings.predicted_words)
        class_counts = np.ones(first_word_symbol)
        for row in suffix_totals:
            class_counts[row.ending] = row.tokens + row.words + (row.ending != END)
        np.subtract.at(
            class_counts, suffix_ids[predicted_words], word_counts[predicted_words] + 1
        )
        class_counts = np.append(class_counts, word_counts[predicted_words] + 1)
        class_of = np.append(
            np.arange(len(class_counts)), suffix_ids[settings.predicted_words :]
        )
        order = np.argsort(hashes)
        num_tokens = sum(row.tokens for row in suffix_totals)
        vocab_size = sum(row.words for row in suffix_totals)
        return cls(
            num_tokens,
            vocab_size,
            settings.endings,
            hashes[order],
            first_word_symbol + order,
            class_of,
            class_counts,
        )

    def symbols_of(self, terms: pa.Array) -> np.ndarray:
        hashes, symbols = _get_hashes_and_suffixes(terms, self.endings)
        matched, vocab_indices = find(hashes, self.hashes)
        symbols[matched] = self.symbols[vocab_indices]
        return symbols


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into ASCII-lowercased words and append an empty string as the end-of-text token."""
    words = split_words(pc.ascii_lower(texts))
    sizes = words.ends - words.starts
    tokens = to_binary(
        words.data[concat_ranges(words.starts, sizes)],
        sizes_to_offsets(np.insert(sizes, words.offsets[1:], 0)),
    )
    return tokens, words.offsets + np.arange(len(words.offsets))


def _get_hashes_and_suffixes(
    terms: pa.Array, num_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary(terms)
    starts, ends = offsets[:-1], offsets[1:]
    suffix_ids = (
        hash_slices(data, np.maximum(starts, ends - 2), ends) % num_suffixes
    ).astype(np.int64) + 1
    return hash_slices(data, starts, ends).view(np.int64), np.where(
        starts == ends, END, suffix_ids
    )


def _build_vocabulary(corpus: EncodedCorpus, settings: ModelSettings) -> DataFrame:
    """Return the hash, suffix class and count of each distinct training token."""

    def build_vocab_rows(terms: pa.Array, counts: np.ndarray) -> pa.Table:
        hashes, suffix_ids = _get_hashes_and_suffixes(terms, settings.endings)
        return pa.table({"hash": hashes, "ending": suffix_ids, "count": counts}).filter(
            counts > 0
        )

    return corpus.distinct_terms(build_vocab_rows, "hash long, ending long, count long")


def _with_symbols_and_log_counts(
    corpus: EncodedCorpus, vocabulary: _Vocabulary
) -> DataFrame:
    """Add each document's token counts, packed `symbols`, and `log_counts` (its tokens' summed `log10(count + 1)`)."""

    def pack_vocab_entries(terms: pa.Array, counts: np.ndarray) -> pa.Array:
        entries = np.empty(len(terms), _VOCAB_ENTRY_DTYPE)
        entries["count"], entries["symbol"] = counts, vocabulary.symbols_of(terms)
        return to_binary(entries, np.arange(len(terms) + 1))

    def make_assembler(packed_entries: np.ndarray) -> Assembler:
        entries = packed_entries.view(_VOCAB_ENTRY_DTYPE)
        log_counts = np.log10(entries["count"] + 1)
        symbols = entries["symbol"].copy()

        def build_columns(codes: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            token_log_counts = log_counts[codes]
            doc_stats = (
                np.diff(offsets),
                list_sums(token_log_counts > 0, offsets),
                list_sums(token_log_counts, offsets),
            )
            return [*map(pa.array, doc_stats), to_binary(symbols[codes], offsets)]

        return build_columns

    return corpus.join_back(
        pack_vocab_entries,
        make_assembler,
        "n_tokens long, n_known long, log_counts double, symbols binary",
    )


def _train_and_average(
    network: Network, texts: DataFrame, seed: tuple[int, ...]
) -> Network:
    """Train a replica of `network` on each partition and return their average, weighted by token count."""
    state_width = 2 * network.settings.dimensions

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(
            network, weights=network.weights.copy(), squares=network.squares.copy()
        )
        rng = np.random.default_rng((*seed, TaskContext.get().partitionId()))
        num_tokens = 0
        for batch in batches:
            for row_slice in blocks.iter_slices(batch["symbols"]):
                symbols, offsets = from_binary(batch["symbols"][row_slice], np.int32)
                replica.learn(symbols, offsets, rng)
                num_tokens += len(symbols)
        if num_tokens:
            state = np.hstack((replica.weights, replica.squares))
            columns = [
                np.arange(len(state)),
                np.full(len(state), num_tokens),
                list(state),
            ]
            yield pa.record_batch(columns, ["row", "tokens", "state"])

    mean_exprs = (
        f"sum(double(state[{column}]) * tokens) / sum(tokens)"
        for column in range(state_width)
    )
    rows = aggregate(
        texts.mapInArrow(train_partition, "row long, tokens long, state array<float>"),
        ["row"],
        *mean_exprs,
    ).collect()
    if not rows:
        return network
    weights, squared_grads = np.hsplit(np.array(sorted(rows), np.float32)[:, 1:], 2)
    return replace(network, weights=weights.copy(), squares=squared_grads.copy())

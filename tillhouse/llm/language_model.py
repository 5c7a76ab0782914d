"""Train a causal self-attention language model on a full corpus and score texts with it.

The model uses a class-factored softmax, so the cost per token is independent of the vocabulary size. The network
predicts the class of the next token. The token's probability within that class is estimated from bigram counts over
all training texts.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, get_parallelism, new_scratch_path
from tillhouse.functions import ColumnOrName
from tillhouse.functions.chance import DEFAULT_SEED, uniform
from tillhouse.llm.attention import Adam, Network, NetworkShape
from tillhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    apply_binary_udf,
    apply_text_udf,
    concat_ranges,
    iter_chunks,
)
from tillhouse.llm.subwords import SubwordEncoder, broadcast_encoder

# Learning rates for the initial single-shard phases. These phases stabilize the hidden representations so that later
# phases can average weights across many shards. Later phases reuse the last rate.
LEARNING_RATES = (0.02, 0.01, 0.005, 0.003)
TOKENS_PER_SHARD = 2_000_000
# Each later phase multiplies the shard count by this factor, so the number of phases is logarithmic in corpus size.
SHARD_GROWTH_FACTOR = 4
WINDOWS_PER_BATCH = 128

_UNIGRAM_PSEUDO_COUNT = 0.05
# Bigram smoothing: pseudo-count per (previous token, class), split among the class members by unigram probability.
_PAIR_PSEUDO_COUNT = 3.0
_CHUNK_BYTES = 1 << 20
_SHARDS_PER_TASK = 32


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables from subword id to embedding row, class, and log2 probability within the class.

    The last id is the boundary token: it pads the start of a text and is predicted at the end.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, spellings: Sequence[str], shape: NetworkShape
    ) -> "Vocabulary":
        """Bucket ids into alphabetical classes of similar total count. Rare ids share their class's embedding."""
        alphabetical_ids = np.array(
            sorted(range(len(counts)), key=spellings.__getitem__)
        )
        capped_counts = np.minimum(counts, counts.sum() / shape.n_classes)[
            alphabetical_ids
        ]
        classes = np.empty(len(counts), np.int32)
        classes[alphabetical_ids] = (
            (np.cumsum(capped_counts) - capped_counts / 2)
            / capped_counts.sum()
            * shape.n_classes
        )
        frequent_ids = np.argsort(-counts, kind="stable")[
            : shape.n_inputs - shape.n_classes
        ]
        rows = classes.copy()
        rows[frequent_ids] = shape.n_classes + np.arange(len(frequent_ids))
        return cls(
            rows, classes, np.log2(counts / np.bincount(classes, counts)[classes])
        )

    def lay_out(
        self, ids: np.ndarray, offsets: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return padded blocks of target ids, their loss mask, and the index of each text's first block.

        Every text is preceded by a block of padding, so no context window crosses into another text.
        """
        lengths = np.diff(offsets)
        block_offsets = lengths_to_offsets(lengths // stride + 2)
        starts = (block_offsets[:-1] + 1) * stride
        targets = np.full(block_offsets[-1] * stride, len(self.rows) - 1, np.int32)
        mask = np.zeros(len(targets), bool)
        mask[concat_ranges(starts, lengths)] = True
        targets[mask] = ids
        mask[starts + lengths] = True
        return targets.reshape(-1, stride), mask.reshape(-1, stride), block_offsets[:-1]

    def batches(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's block slice, the embedding rows of the preceding tokens, and the target classes."""
        previous_ids = np.roll(targets, 1)
        for start in range(1, len(targets), WINDOWS_PER_BATCH):
            blocks = slice(start, start + WINDOWS_PER_BATCH)
            yield blocks, self.rows.take(
                previous_ids[start - 1 : blocks.stop]
            ), self.classes.take(targets[blocks])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size is bounded by ``shape`` and the tokenizer, regardless of corpus size.

    ``lifts[a, b]`` is the log2 ratio of the within-class probability of embedding row ``b`` given previous row ``a``
    to its unconditional within-class probability.
    """

    vocabulary: Vocabulary
    shape: NetworkShape
    parameters: np.ndarray
    lifts: np.ndarray

    def score(self, ids: ColumnOrName = "ids") -> Column:
        """Return a struct of each tokenized text's log10 probability ``score`` and token count ``n_subwords``.

        Both include the end-of-text token, which is the only token of a null or empty text. Each token is scored once,
        with more than ``shape.stride`` tokens of context where available.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            network = Network(self.shape, self.parameters)
            vocabulary = self.vocabulary
            ids, offsets = _unpack_token_ids(texts, len(vocabulary.rows))
            targets, mask, first_blocks = vocabulary.lay_out(
                ids, offsets, self.shape.stride
            )
            block_scores = np.zeros(len(targets))
            for blocks, inputs, classes in vocabulary.batches(targets):
                log_probs = network.log_probabilities(
                    inputs, classes
                ) + vocabulary.log_shares.take(targets[blocks])
                log_probs += self.lifts.take(
                    inputs[1:] * self.shape.n_inputs
                    + vocabulary.rows.take(targets[blocks])
                )
                block_scores[blocks] = np.einsum("bt,bt->b", log_probs, mask[blocks])
            scores = np.add.reduceat(block_scores, first_blocks) * math.log10(2)
            return pa.record_batch(
                {"score": scores, "n_subwords": np.diff(offsets) + 1}
            ).to_struct_array()

        return apply_binary_udf(score_texts, "score double, n_subwords bigint", ids)


def tokenize(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``text`` with packed subword ``ids`` and materialize the result for training and scoring."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        id_type = np.min_scalar_type(len(encoder.value.spellings))
        return to_binary_array(ids.astype(id_type), offsets).cast(pa.binary())

    return materialize(
        documents.withColumn("ids", apply_text_udf(encode_texts, "binary")).drop("text")
    )


def train_language_model(
    tokenized: DataFrame,
    shape: NetworkShape = NetworkShape(),
    shard_tokens: int = TOKENS_PER_SHARD,
    tokenizer_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a model for one epoch over all tokenized documents.

    A row hash assigns documents to shards of about ``shard_tokens`` tokens and orders them within each shard, so the
    model depends only on the rows, not on file layout, partitioning or core count. In each phase, all shards start from
    the same weights and run Adam on their own documents; Spark then averages the results, weighted by token count.
    Failed tasks are safe to retry. Empty input gives a uniform distribution over subwords.
    """
    spellings = [*SubwordEncoder(tokenizer_path).spellings, ""]
    counts = _count_subwords(tokenized, len(spellings)) + _UNIGRAM_PSEUDO_COUNT
    vocabulary = Vocabulary.from_counts(counts, spellings, shape)
    class_priors = (
        np.bincount(vocabulary.classes, counts, shape.n_classes) / counts.sum()
    )
    parameters = Network.untrained(shape, class_priors, seed).parameters

    phases = plan_phases(math.ceil(counts.sum() / shard_tokens))
    sharded_df = _assign_shards(tokenized, phases, seed)
    for phase_index, shards in enumerate(phases):
        n_tasks = min(
            len(shards),
            max(
                get_parallelism(sharded_df.sparkSession),
                len(shards) // _SHARDS_PER_TASK,
            ),
        )
        phase_df = sharded_df.filter(F.col("phase") == phase_index).repartitionById(
            n_tasks, F.col("shard") % n_tasks
        )
        learning_rate = LEARNING_RATES[min(phase_index, len(LEARNING_RATES) - 1)]
        parameters = _train_phase(
            phase_df.sortWithinPartitions("turn"),
            vocabulary,
            shape,
            parameters,
            learning_rate,
        )
    return LanguageModel(
        vocabulary, shape, parameters, _compute_lifts(tokenized, vocabulary, shape)
    )


def plan_phases(n_shards: int) -> list[range]:
    """Return the range of shard ids for each phase. There is always at least one shard per learning rate."""
    phases = [range(shard_id, shard_id + 1) for shard_id in range(len(LEARNING_RATES))]
    while (start := phases[-1].stop) < n_shards:
        phases.append(
            range(start, min(start + SHARD_GROWTH_FACTOR * len(phases[-1]), n_shards))
        )
    return phases


def _assign_shards(
    tokenized: DataFrame, phases: Sequence[range], seed: int
) -> DataFrame:
    """Return ``ids``, sort key ``turn``, ``shard`` and ``phase``, written partitioned by phase to allow pruning."""
    sharded_df = tokenized.select(
        "ids", uniform(f"{seed}:turn", "doc_id", "ids").alias("turn")
    )
    sharded_df = sharded_df.withColumn(
        "shard", F.floor(F.col("turn") * phases[-1].stop).cast("int")
    )
    sharded_df = sharded_df.withColumn(
        "phase",
        sum((F.col("shard") >= shards.start).cast("int") for shards in phases[1:]),
    )
    path = new_scratch_path(sharded_df.sparkSession, "shards")
    sharded_df.write.partitionBy("phase").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _count_subwords(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for ids, offsets in _iter_token_chunks(batches, vocab_size):
            counts += np.bincount(ids, minlength=vocab_size)
            counts[-1] += len(offsets) - 1
        yield _entries(counts)

    return _sum_task_vectors(tokenized.select("ids"), count_partition, vocab_size)


def _train_phase(
    tokenized: DataFrame,
    vocabulary: Vocabulary,
    shape: NetworkShape,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def train_shard(texts: Iterable[bytes]) -> np.ndarray:
        network, n_tokens = Network(shape, parameters), 0
        optimizer = Adam(network.parameters, learning_rate)
        for chunk in _rebatch_texts(texts):
            targets, mask, _ = vocabulary.lay_out(
                *_unpack_token_ids(chunk, len(vocabulary.rows)), shape.stride
            )
            for blocks, inputs, classes in vocabulary.batches(targets):
                optimizer.step(network.gradient(inputs, classes, mask[blocks]))
            n_tokens += np.count_nonzero(mask)
        optimizer.flush()
        return (
            np.append(network.parameters - parameters, 1).astype(np.float64) * n_tokens
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_deltas = np.zeros(len(parameters) + 1)
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, shard_rows in groupby(rows, itemgetter(0)):
            weighted_deltas += train_shard(ids for _, ids in shard_rows)
        yield _entries(weighted_deltas)

    sums = _sum_task_vectors(
        tokenized.select("shard", "ids"), train_partition, len(parameters) + 1
    )
    return (parameters + sums[:-1] / max(sums[-1], 1)).astype(np.float32)


def _rebatch_texts(texts: Iterable[bytes]) -> Iterator[pa.LargeBinaryArray]:
    """Regroup texts into chunks whose boundaries do not depend on Spark's batching."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        if chunk_bytes >= _CHUNK_BYTES:
            yield pa.array(chunk, pa.large_binary())
            chunk, chunk_bytes = [], 0
        chunk.append(text)
        # Add a fixed overhead, since even an empty text is padded to two blocks.
        chunk_bytes += len(text) + 64
    yield pa.array(chunk, pa.large_binary())


def _compute_lifts(
    tokenized: DataFrame, vocabulary: Vocabulary, shape: NetworkShape
) -> np.ndarray:
    n_rows = shape.n_inputs

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_rows * n_rows)
        for ids, offsets in _iter_token_chunks(batches, len(vocabulary.rows)):
            rows = np.insert(vocabulary.rows.take(ids), offsets, vocabulary.rows[-1])
            np.add.at(counts, rows[:-1] * n_rows + rows[1:], 1.0)
        yield _entries(counts)

    bigrams = _sum_task_vectors(
        tokenized.select("ids"), count_bigrams, n_rows * n_rows
    ).reshape(n_rows, n_rows)
    priors = np.bincount(vocabulary.rows, np.exp2(vocabulary.log_shares), n_rows)
    lifts = np.zeros((n_rows, n_rows), np.float32)
    for class_id in range(shape.n_classes):
        members = np.unique(vocabulary.rows[vocabulary.classes == class_id])
        class_totals = (
            bigrams[:, members].sum(axis=1, keepdims=True) + _PAIR_PSEUDO_COUNT
        )
        lifts[:, members] = np.log2(
            (bigrams[:, members] / priors[members] + _PAIR_PSEUDO_COUNT) / class_totals
        )
    return lifts


def _unpack_token_ids(
    texts: pa.LargeBinaryArray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all texts as one flat array, along with the offsets that delimit each text."""
    (data, byte_offsets), id_type = flatten_bytes(texts), np.min_scalar_type(
        vocab_size - 1
    )
    return data.view(id_type), byte_offsets // id_type.itemsize


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _unpack_token_ids(chunk, vocab_size)
        for batch in batches
        for chunk in iter_chunks(batch["ids"], _CHUNK_BYTES)
    )


def _entries(vector: np.ndarray) -> pa.RecordBatch:
    positions = np.flatnonzero(vector)
    return pa.record_batch({"position": positions, "amount": vector[positions]})


def _sum_task_vectors(
    tokenized: DataFrame, partition_func: Callable, size: int
) -> np.ndarray:
    """Sum the per-task vectors in a shuffle, so the driver collects only one vector regardless of the task count."""
    entries_df = tokenized.mapInArrow(partition_func, "position bigint, amount double")
    sums = entries_df.groupBy("position").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["position"].to_numpy(), sums["amount"].to_numpy(), size)

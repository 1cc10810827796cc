"""Train a recurrent language model on a corpus and use it to score whole documents.

Training is a single epoch. Documents are hash-partitioned into rounds, and each round into shards
of bounded size. Each shard trains its own model replica with truncated backpropagation through
time, and the replicas are averaged after each round (federated averaging, McMahan et al., 2017).

The network predicts symbols (see ``vocabulary``). A token's probability is that of its symbol times
its share of the symbol's counts, so the model is a distribution over all corpus tokens, with mass
reserved for unseen ones. Only counts of frequent tokens are broadcast; the rest are joined.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footreach.functions.sql import double
from footreach.llm.gru import Network
from footreach.llm.tasks import (
    Batches,
    select_id_and_text,
    cache_per_worker,
    sum_vectors,
)
from footreach.llm.texts import Ragged, small_batches, segment_sums
from footreach.llm.vocabulary import (
    ENDINGS,
    SMOOTHING,
    Vocabulary,
    count_tokens,
    token_keys,
)
from footreach.operators.frames import aggregate
from footreach.sources.scratch import stage

DEFAULT_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 1"

_SYMBOL_DTYPE = "<u2"
# Weight deltas are summed as integer multiples of this step, so shard order cannot affect the sum.
_WEIGHT_QUANTIZATION_STEP = 2.0**-12
_UPDATES_PER_SHARD = 400
_MAX_LANES = 256
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, symbols binary, unlisted array<long>, n_tokens long,"
    " n_listed long, log_counts double, log_masses double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    ``window`` is the number of backpropagation steps. ``rate`` is the initial learning rate, which
    decays linearly to ``rate / rounds`` in the last round. ``table_size`` limits the number of
    broadcast token counts and does not affect the scores.
    """

    words: int = 2048
    hidden: int = 16
    classes: int = 32
    window: int = 16
    rounds: int = 4
    rate: float = 0.02
    shard_tokens: int = 2_000_000
    table_size: int = 1_000_000

    def __post_init__(self):
        if self.words + ENDINGS > 1 << 16:
            raise ValueError("symbols must fit in 16 bits")


DEFAULT_TRAINING = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the full token count table, the vocabulary, the network and its weights."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Network
    vector: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as held-out data, returning the same columns as ``score_corpus``."""
        return _scores(
            self,
            _encode_texts(
                select_id_and_text(docs, "true AS held_out"), self.vocabulary
            ),
        )


def train_model(
    docs: DataFrame, config: TrainingConfig = DEFAULT_TRAINING
) -> LanguageModel:
    """Train a model on all (``doc_id``, ``text``) rows, e.g. a reference corpus of known quality."""
    return _fit(select_id_and_text(docs, "false AS held_out"), config)[0]


def score_corpus(
    docs: DataFrame,
    held_out: str = DEFAULT_HOLDOUT_CONDITION,
    config: TrainingConfig = DEFAULT_TRAINING,
) -> DataFrame:
    """Train on the rows where the SQL condition ``held_out`` is not true, then score all rows.

    - ``doc_id``, ``held_out`` and ``n_tokens``, of which ``n_known`` occur in the training set.
    - ``train_tokens``: the number of tokens in the training set.
    - ``base_score``: the log10 probability of the text under a smoothed unigram baseline.
    - ``score``: its log10 probability under the model, with hidden state kept across the text.

    Null or empty text is encoded as a single end token. Duplicate rows are each counted and scored.
    With no training data, all endings are equally likely. No other column is read, and empty input
    gives empty output. Each text is scored sequentially, so a very long one can cause a straggler.
    """
    texts = select_id_and_text(docs, f"coalesce({held_out}, false) AS held_out")
    return _scores(*_fit(texts, config))


def _fit(texts: DataFrame, config: TrainingConfig) -> tuple[LanguageModel, DataFrame]:
    counts = count_tokens(texts.where("NOT held_out"))
    vocabulary = Vocabulary.of(counts, config.words, config.table_size)
    encoded = _encode_texts(texts, vocabulary)
    network = Network(vocabulary.masses, config.hidden, config.classes)
    weights = network.initial_vector()

    train_df = encoded.where("NOT held_out").selectExpr(
        "symbols", "xxhash64(doc_id, symbols) AS draw"
    )
    tokens_per_round = vocabulary.total / config.rounds
    num_shards = max(math.ceil(tokens_per_round / config.shard_tokens), 1)
    # Reduce the batch size for small corpora so that training still makes enough updates.
    batch_size = math.ceil(
        tokens_per_round / num_shards / config.window / _UPDATES_PER_SHARD
    )
    batch_size = min(max(batch_size, 1), _MAX_LANES)
    for round_index in range(config.rounds):
        learning_rate = config.rate * (1 - round_index / config.rounds)
        train_fn = partial(
            network.trained, lanes=batch_size, steps=config.window, rate=learning_rate
        )
        round_df = train_df.where(f"pmod(draw, {config.rounds}) = {round_index}")
        weights = _run_averaging_round(round_df, num_shards, train_fn, weights)
    return LanguageModel(counts, vocabulary, network, weights), encoded


def _run_averaging_round(
    round_df: DataFrame,
    num_shards: int,
    train_fn: Callable[..., np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    def compute_weight_delta(batches: Batches) -> np.ndarray:
        """Return one shard's quantized weight delta, followed by 1 if any weight changed, else 0."""
        streams = (
            Ragged.from_binary(batch["symbols"], _SYMBOL_DTYPE).values
            for batch in batches
        )
        delta = train_fn(weights, streams) - weights
        return np.append(
            np.rint(delta / _WEIGHT_QUANTIZATION_STEP), delta.any()
        ).astype(np.int64)

    shards = round_df.repartition(num_shards, "draw").sortWithinPartitions("draw")
    sums = sum_vectors(
        shards.select("symbols"), compute_weight_delta, len(weights) + 1, num_shards
    )
    return weights + (sums[:-1] * _WEIGHT_QUANTIZATION_STEP / max(sums[-1], 1)).astype(
        weights.dtype
    )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as symbols, sums over tokens in the broadcast table, and keys of the rest."""
    get_vocabulary = cache_per_worker(texts.sparkSession, lambda: vocabulary)

    def encode(batches: Batches) -> Batches:
        log_masses = np.log10(get_vocabulary().masses)
        for batch in small_batches(batches):
            keys = token_keys(batch["text"])
            symbols, is_listed, log_counts = get_vocabulary().look_up(keys.values)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": Ragged(symbols, keys.offsets).to_binary(),
                    "unlisted": keys.where(~is_listed).to_lists(),
                    "n_tokens": keys.lengths,
                    "n_listed": segment_sums(is_listed, keys.offsets),
                    "log_counts": segment_sums(log_counts, keys.offsets, float),
                    "log_masses": segment_sums(
                        log_masses[symbols], keys.offsets, float
                    ),
                }
            )

    encoded = texts.mapInArrow(encode, _ENCODED_SCHEMA)
    return stage(
        encoded.selectExpr("*", "monotonically_increasing_id() AS row_id"), "symbols"
    )


def _scores(model: LanguageModel, encoded: DataFrame) -> DataFrame:
    network = model.network
    weights = model.vector
    vocabulary = model.vocabulary

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            documents = Ragged.from_binary(batch["symbols"], _SYMBOL_DTYPE)
            scores = network.log_likelihoods(weights, documents) / math.log(10)
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", pa.array(scores)
            )

    schema = encoded.drop("unlisted", "symbols").schema.add("log_symbols", "double")
    scored = encoded.drop("unlisted").mapInArrow(score_batches, schema)

    unlisted_tokens = encoded.selectExpr("row_id", "explode(unlisted) AS token")
    log_joined_expr = f"sum(log10(count + {double(SMOOTHING)})) AS log_joined"
    joined_counts = unlisted_tokens.join(model.counts, "token")
    joined_counts = aggregate(
        joined_counts, ["row_id"], "count(*) AS n_joined", log_joined_expr
    )
    doc_stats = scored.join(joined_counts, "row_id", "left").fillna(
        0, ["n_joined", "log_joined"]
    )

    log_unseen_expr = (
        f"(n_tokens - n_listed - n_joined) * {double(math.log10(SMOOTHING))}"
    )
    log_counts_expr = f"log_counts + log_joined + {log_unseen_expr}"
    log_total = math.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    return doc_stats.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_listed + n_joined AS n_known",
        f"{vocabulary.total}L AS train_tokens",
        f"{log_counts_expr} - n_tokens * {double(log_total)} AS base_score",
        f"{log_counts_expr} - log_masses + log_symbols AS score",
    )

"""Scores documents with a recurrent language model that is trained on the corpus itself.

Word counts cover all training documents and stay distributed. The network predicts the most frequent words directly.
All other words map to a single rare-word token, whose probability is split among them by their add-one smoothed counts,
so the model is a normalized distribution over the full vocabulary plus one out-of-vocabulary (OOV) word.

Training runs for one epoch, split into rounds. In each round, every partition starts from the shared weights and trains
on its part of that round's documents, and the resulting weights are averaged.

Words are identified by 64-bit hashes, so all broadcast data has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.llm.arrays import (
    Words,
    counts_to_offsets,
    batch_by_size,
    list_array,
    segment_ids,
    text_chunks,
)
from modelmill.llm.frames import (
    schema_with_id,
    select_id_and_text,
    null_to_empty,
    stored,
)
from modelmill.llm.recurrent import Learner, Network
from modelmill.operators.joins import lookup_join
from modelmill.session import register_pickle_by_value
from modelmill.sources.files import Folder

register_pickle_by_value(__name__)

# Number of word counts broadcast to tasks, at 16 bytes each. Less frequent words are looked up with a join.
COMMON_WORDS = 1 << 18

_TOKENS_PER_BATCH = 3 << 20
_MODELS_PER_AVERAGE = 32


@dataclass(frozen=True)
class TrainingSchedule:
    """The document share and learning rate of each round, and the truncated backpropagation ``window`` in steps.

    Early rounds are short so that partitions align their hidden units before training independently for longer.
    """

    rounds: tuple[tuple[int, float], ...] = ((1, 0.04), (3, 0.02), (6, 0.007))
    window: int = 16


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` has the ``count`` of every training ``word``; ``common`` has the top words by descending count."""

    network: Network
    weights: np.ndarray
    counts: DataFrame
    common: pa.Table
    documents: int
    tokens: int
    distinct: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        network: Network = Network(),
        schedule: TrainingSchedule = TrainingSchedule(),
        *,
        text_column: str = "text",
        common_words: int = COMMON_WORDS,
    ) -> LanguageModel:
        """Train on all ``documents``. Each text is ASCII-lowercased, split on whitespace and given an end token.

        Null text is treated as empty and duplicate rows are all counted. With no documents, the end token and an OOV
        word are equally likely.
        """
        texts = documents.select(null_to_empty(text_column).alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word long, count long")
        counts = stored(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        common, n_words, n_distinct = _most_frequent_words(
            counts, max(common_words, network.rare)
        )
        n_docs = texts.count()

        masses = np.zeros(network.end + 1)
        smoothed = common["count"].to_numpy()[: network.rare] + 1
        masses[: len(smoothed)], masses[network.rare :] = smoothed, (
            n_words + n_distinct + 1 - smoothed.sum(),
            n_docs + 1,
        )
        weights = network.initial(masses / masses.sum())

        bucket_bounds = list(
            accumulate((share for share, _ in schedule.rounds), initial=0)
        )
        bucket = F.pmod(F.xxhash64("text"), F.lit(bucket_bounds[-1]))
        for low, (share, learning_rate) in zip(bucket_bounds, schedule.rounds):
            learner = Learner(network, weights, learning_rate, schedule.window)
            weights = _train_round(
                texts.where(bucket.between(low, low + share - 1)),
                learner,
                common["word"].to_numpy(),
            )
        return cls(
            network,
            weights,
            counts,
            common,
            n_docs,
            n_words + n_docs,
            n_distinct + bool(n_docs),
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a new ``folder``. The weights are written last, so a partial save cannot be loaded."""
        self.counts.write.parquet((folder / "counts").path)
        metadata = {
            "network": asdict(self.network),
            "documents": self.documents,
            "common_words": len(self.common),
        }
        folder.create_json("model.json", metadata | {"weights": self.weights.tolist()})

    @classmethod
    def load(cls, folder: Folder) -> LanguageModel:
        saved = folder.read_json("model.json")
        counts = folder.spark.read.parquet((folder / "counts").path)
        common, n_words, n_distinct = _most_frequent_words(
            counts, saved["common_words"]
        )
        weights = np.array(saved["weights"], np.float32)
        n_docs = saved["documents"]
        return cls(
            Network(**saved["network"]),
            weights,
            counts,
            common,
            n_docs,
            n_words + n_docs,
            n_distinct + bool(n_docs),
        )

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each document's id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

        ``score`` is the log10 probability of the full, untruncated text. ``base_score`` is the same under an add-one
        unigram model, and ``n_known`` counts the tokens seen in training. Null or empty text is a single end token.
        Null ids and duplicate rows are scored normally, other columns are ignored, and empty input returns no rows.
        """
        texts = select_id_and_text(documents, id_column, text_column)
        fields = "n_words long, n_common long, common_logs double, n_rare long, rare_logs double, others array<long>"
        scored = texts.mapInArrow(
            self._scorer(), schema_with_id(texts, f"{fields}, network_score double")
        )
        scored = stored(
            scored.withColumn("row", F.monotonically_increasing_id()), "network-scores"
        )
        other_word_stats = (
            lookup_join(
                scored.select("row", F.explode("others").alias("word")),
                self.counts,
                ["word"],
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("n_others"),
                F.sum(F.log10(F.col("count") + 1)).alias("other_logs"),
            )
        )
        n_tokens = F.col("n_words") + 1
        other_logs = F.coalesce("other_logs", F.lit(0.0))
        total_mass = self.tokens + self.distinct + 1
        smoothed = self.common["count"].to_numpy()[: self.network.rare] + 1
        rare_mass = (
            total_mass - self.documents - bool(self.documents) - int(smoothed.sum())
        )
        base = (
            F.col("common_logs")
            + other_logs
            + math.log10(self.documents + 1)
            - n_tokens * math.log10(total_mass)
        )
        score = (
            F.col("network_score")
            + F.col("rare_logs")
            + other_logs
            - F.col("n_rare") * math.log10(rare_mass)
        )
        return scored.join(other_word_stats, "row", "left").select(
            F.col("id").alias(id_column),
            n_tokens.alias("n_tokens"),
            (
                F.col("n_common")
                + F.coalesce("n_others", F.lit(0))
                + int(self.documents > 0)
            ).alias("n_known"),
            base.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )

    def _scorer(self):
        network = self.network
        broadcast_model = self.counts.sparkSession.sparkContext.broadcast(
            (self.weights, self.common)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights, common = broadcast_model.value
            word_index = pd.Index(common["word"].to_numpy())
            log_counts = np.append(np.log10(common["count"].to_numpy() + 1.0), 0)
            chunks = (
                _score_common_words(chunk, word_index, log_counts, network)
                for chunk in text_chunks(batches)
            )
            for batch in batch_by_size(
                chunks, lambda chunk: len(chunk[0]), _TOKENS_PER_BATCH
            ):
                streams, stats = zip(*batch)
                stats = pa.concat_batches(stats)
                offsets = counts_to_offsets(stats["n_words"].to_numpy() + 1)
                log_probs = network.log_probabilities(
                    weights, np.concatenate(streams), offsets
                ) / math.log(10)
                yield stats.append_column("network_score", pa.array(log_probs))

        return score_partition


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return words.hashes().view(np.int64), words.bounds


def _build_token_stream(
    ranks: np.ndarray, offsets: np.ndarray, network: Network
) -> np.ndarray:
    """Convert word frequency ranks (-1 if unranked) to token ids, with an end token after each document."""
    tokens = np.where(ranks < 0, network.rare, np.minimum(ranks, network.rare)).astype(
        np.int32
    )
    return np.insert(tokens, offsets[1:], network.end)


def _score_common_words(
    texts: pa.RecordBatch, word_index: pd.Index, logs: np.ndarray, network: Network
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the token stream and, for each text, its common-word aggregates and the hashes of its other words."""
    hashes, offsets = _hash_words(texts["text"])
    ranks = word_index.get_indexer(hashes)
    doc_indices = segment_ids(np.diff(offsets))
    other_indices = np.flatnonzero(ranks < 0)
    mid_freq_indices = np.flatnonzero(ranks >= network.rare)
    other_offsets = np.searchsorted(other_indices, offsets)
    stats = {
        "id": texts["id"],
        "n_words": np.diff(offsets),
        "n_common": np.diff(offsets - other_offsets),
        "common_logs": np.bincount(doc_indices, logs[ranks], len(texts)).astype(float),
        "n_rare": np.diff(np.searchsorted(mid_freq_indices, offsets) + other_offsets),
        "rare_logs": np.bincount(
            doc_indices[mid_freq_indices], logs[ranks[mid_freq_indices]], len(texts)
        ).astype(float),
        "others": list_array(hashes[other_indices], other_offsets),
    }
    return _build_token_stream(ranks, offsets, network), pa.record_batch(stats)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (_hash_words(chunk["text"])[0] for chunk in text_chunks(batches))
    for batch in batch_by_size(chunks, len, _TOKENS_PER_BATCH):
        yield pa.record_batch(
            list(np.unique(np.concatenate(batch), return_counts=True)),
            ["word", "count"],
        )


def _most_frequent_words(counts: DataFrame, limit: int) -> tuple[pa.Table, int, int]:
    """Return the top ``limit`` words by descending count, the total word count and the distinct word count.

    A histogram of the counts, which has at most sqrt(2 * corpus length) rows, gives the minimum count that can qualify.
    Filtering on it first avoids having every partition send its own top ``limit`` words.
    """
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cumulative = accumulate(n_words for _, n_words in histogram)
    min_count = next(
        (
            count
            for (count, _), n_words in zip(histogram, cumulative)
            if n_words >= limit
        ),
        0,
    )
    common = (
        counts.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    return (
        common,
        sum(count * n_words for count, n_words in histogram),
        sum(n_words for _, n_words in histogram),
    )


def _train_round(
    texts: DataFrame, learner: Learner, common_hashes: np.ndarray
) -> np.ndarray:
    """Train a copy of ``learner`` on each partition and average the models, weighted by token count."""
    network = learner.network
    vocabulary = common_hashes[: network.rare]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_index, tokens_seen = pd.Index(vocabulary), 0
        chunks = (_hash_words(chunk["text"]) for chunk in text_chunks(batches))
        streams = (
            _build_token_stream(word_index.get_indexer(hashes), offsets, network)
            for hashes, offsets in chunks
        )
        for stream in map(
            np.concatenate, batch_by_size(streams, len, _TOKENS_PER_BATCH)
        ):
            learner.learn(stream)
            tokens_seen += len(stream)
        if tokens_seen:
            yield _model_row(learner.weights, tokens_seen)

    models = texts.mapInArrow(train_partition, "weights binary, seen long")
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > _MODELS_PER_AVERAGE:
        n_partitions = -(-n_partitions // _MODELS_PER_AVERAGE)
        models = models.repartition(n_partitions).mapInArrow(
            _average_weights, models.schema
        )
    averaged = next(_average_weights(models.toArrow().to_batches()), None)
    return (
        learner.weights
        if averaged is None
        else np.frombuffer(averaged["weights"][0].as_py(), np.float32)
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, tokens_seen = 0.0, 0
    for model in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += (
            np.frombuffer(model["weights"], np.float32).astype(float) * model["seen"]
        )
        tokens_seen += model["seen"]
    if tokens_seen:
        yield _model_row(weighted_sum / tokens_seen, tokens_seen)


def _model_row(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.record_batch(
        {"weights": [weights.astype(np.float32).tobytes()], "seen": [seen]}
    )

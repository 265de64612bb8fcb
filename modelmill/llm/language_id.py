"""Language identification by Bayesian fusion of text likelihood and source metadata.

    posterior ~ P(text | language) * P(declared language | language) * P(language | host)

The likelihood comes from naive Bayes on byte trigrams. The other factors are learned without labels, using each
document's text-only prediction as a vote. A host's prior is its vote distribution, smoothed hierarchically towards its
registered domain, its domain suffix and the whole corpus. A document's own vote is left out. The reliability of markup
is estimated per declared language, so template defaults get little weight and deliberate tags get more.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.addresses import extract_domain_parts
from modelmill.llm.arrays import list_array, raw_bytes, text_chunks
from modelmill.llm.frames import attach, let, null_to_empty, stored, exclude_keys
from modelmill.session import register_pickle_by_value
from modelmill.sources.files import Folder

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs whose sites are mostly in one language.
COUNTRY_SUFFIXES_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_LEVELS = ("suffix", "domain", "host")
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)
# _NOISE is the uniform smoothing weight. Each letter appears in three trigrams, so each trigram is weighted by 1/3.
_NOISE, _TRIGRAM_WEIGHT = 0.02, 1 / 3


@dataclass(frozen=True)
class TrigramModel:
    """Hashed trigram log probabilities, ``log_shares[language, bucket]``. The last language, ``und``, is uniform."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> TrigramModel:
        """Count trigrams over the full text of all labelled rows. Raise if distinct labels exceed ``MAX_LANGUAGES``."""
        train_df = labelled_df.select(
            null_to_empty(text_column).alias("text"),
            F.col(label_column).cast("string").alias("label"),
        )
        train_df = train_df.filter(~F.col("label").isin("", UNDETERMINED))
        languages = sorted(
            row.label
            for row in train_df.select("label").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} holds more than {MAX_LANGUAGES} languages"
            )

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) * _BUCKETS, np.int64)
            for batch in text_chunks(batches):
                buckets, bounds = _hash_trigrams(batch["text"])
                labels = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
                np.add.at(
                    counts, np.repeat(labels * _BUCKETS, np.diff(bounds)) + buckets, 1
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        sparse_counts = (
            train_df.mapInArrow(count_trigrams, "cell long, count long")
            .groupBy("cell")
            .agg(F.sum("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages) + 1, _BUCKETS))
        counts.flat[sparse_counts[0].to_numpy()], counts[-1] = (
            sparse_counts[1].to_numpy(),
            1,
        )
        probs = (1 - _NOISE) * counts / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        ) + _NOISE / _BUCKETS
        return cls((*languages, UNDETERMINED), np.log(probs).astype(np.float32))

    def save(self, folder: Folder) -> None:
        """Save the model to a new ``folder``. The language list is written last, so a partial save cannot be loaded."""
        table = pa.table(
            {
                "position": np.arange(len(self.languages)),
                "log_shares": list(self.log_shares),
            }
        )
        folder.spark.createDataFrame(table).write.parquet((folder / "shares").path)
        folder.create_json("model.json", {"languages": self.languages})

    @classmethod
    def load(cls, folder: Folder) -> TrigramModel:
        languages = tuple(folder.read_json("model.json")["languages"])
        table = (
            folder.spark.read.parquet((folder / "shares").path)
            .toArrow()
            .sort_by("position")
        )
        return cls(languages, np.stack(table["log_shares"].to_numpy()))

    def with_likelihoods(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its trigram count (``trigrams``) and per-language log-likelihoods (``logs``)."""
        broadcast_log_probs = df.sparkSession.sparkContext.broadcast(self.log_shares)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches):
                buckets, bounds = _hash_trigrams(batch["text"])
                log_likelihoods = np.zeros((len(batch), len(broadcast_log_probs.value)))
                has_trigrams = np.diff(bounds) > 0
                for language_index, log_probs in enumerate(broadcast_log_probs.value):
                    log_likelihoods[has_trigrams, language_index] = np.add.reduceat(
                        log_probs.take(buckets), bounds[:-1][has_trigrams]
                    )
                scores = list_array(
                    _TRIGRAM_WEIGHT * log_likelihoods.ravel(),
                    np.arange(len(batch) + 1) * log_likelihoods.shape[1],
                )
                batch_with_counts = batch.drop_columns("text").append_column(
                    "trigrams", pa.array(np.diff(bounds))
                )
                yield batch_with_counts.append_column("logs", scores)

        new_columns = {
            "trigrams": F.lit(None).cast("long"),
            "logs": F.lit(None).cast("array<double>"),
        }
        return df.mapInArrow(
            score_batches, df.drop("text").withColumns(new_columns).schema
        )


@dataclass(frozen=True)
class FusionParams:
    """``smoothing`` is the pseudo-count of each level's prior. ``trust`` is the prior probability that a country suffix
    or declared language is correct. ``min_confidence`` is the minimum posterior required to accept a prediction.
    """

    smoothing: float = 10.0
    trust: float = 0.8
    min_confidence: float = 0.5


def declared_language(html: str | Column) -> Column:
    """Extract the language declared in a page's ``html`` or ``meta`` element, or null if there is none."""
    patterns = (
        r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]++)""",
        r"""(?i)<meta(?=[^<>]*?(?:content-language|og:locale["']))[^<>]*?\scontent\s*+=\s*+["']?([a-z]++)""",
    )
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in patterns
        )
    )


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    passthrough_columns: Sequence[str | Column],
    *,
    text: str | Column = "text",
    host: str | Column | None = None,
    declared: str | Column | None = None,
    fusion: FusionParams = FusionParams(),
) -> DataFrame:
    """Return ``passthrough_columns``, ``language``, ``confidence``, ``text_language`` and ``accepted`` for each row.

    ``host`` can be any source identifier. ``text_language`` is the text-only prediction. Text that is null, has no
    letters or uses an unknown script is labelled ``und`` and never accepted. A null or empty host or declaration
    contributes no evidence. Texts are not truncated, ties go to the language that sorts first, and duplicate rows vote
    separately. Other columns are ignored, and empty input produces an empty result.
    """
    null_string = F.lit(None).cast("string")
    languages = F.lit(list(model.languages))
    language_tag = F.regexp_extract(
        F.lower(null_string if declared is None else declared), "[a-z]+", 0
    )
    features_df = df.select(
        F.struct(*passthrough_columns).alias("carried"),
        null_to_empty(text).alias("text"),
        F.nullif(F.lower(null_string if host is None else host), F.lit("")).alias(
            "host"
        ),
        (F.nullif(F.array_position(languages, language_tag), F.lit(0)) - 1).alias(
            "declared"
        ),
    )
    vote = F.when(F.col("trigrams") > 0, _array_argmax(F.col("logs")))
    scored_df = model.with_likelihoods(features_df).withColumns(
        {"vote": vote, **extract_domain_parts(F.col("host"))}
    )
    scored_df = stored(scored_df, "likelihoods")

    vote_counts = stored(
        scored_df.filter("vote is not null")
        .groupBy(*_LEVELS, "declared", "vote")
        .count(),
        "votes",
    )
    confusion_matrix = np.zeros((len(model.languages), len(model.languages) + 1))
    for predicted_index, declared_index, count in (
        vote_counts.groupBy("vote", "declared").sum("count").collect()
    ):
        confusion_matrix[
            predicted_index, -1 if declared_index is None else declared_index
        ] = count

    prior = _suffix_prior(
        confusion_matrix.sum(axis=1) + 1, model.languages, fusion.trust
    )
    for level, child_level in zip_longest(_LEVELS, _LEVELS[1:]):
        level_counts = (
            vote_counts.groupBy(level, "vote")
            .agg(F.sum("count").alias("count"))
            .groupBy(level)
        )
        level_counts = level_counts.agg(
            F.map_from_entries(F.collect_list(F.struct("vote", "count"))),
            F.sum("count"),
        )
        scored_df = attach(
            scored_df,
            level_counts.toDF(level, f"{level}_votes", f"{level}_total"),
            [level],
            "left",
        )
        prior = _smooth_prior(prior, level, child_level, fusion.smoothing)

    log_prior = F.zip_with(
        prior,
        _declaration_likelihoods(confusion_matrix[:, :-1], fusion),
        lambda a, b: F.log(a * b),
    )
    scored_df = scored_df.withColumn(
        "posterior", _softmax(F.zip_with(log_prior, "logs", lambda a, b: a + b))
    )
    language = F.when(
        F.col("trigrams") > 0, F.get(languages, _array_argmax(F.col("posterior")))
    )
    return scored_df.select(
        "carried",
        F.coalesce(language, F.lit(UNDETERMINED)).alias("language"),
        F.when(F.col("trigrams") > 0, F.array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        F.coalesce(F.get(languages, "vote"), F.lit(UNDETERMINED)).alias(
            "text_language"
        ),
    ).select(
        "carried.*",
        "language",
        "confidence",
        "text_language",
        (
            (F.col("language") != UNDETERMINED)
            & (F.col("confidence") >= fusion.min_confidence)
        ).alias("accepted"),
    )


def filter_by_language(
    documents: DataFrame,
    model: TrigramModel,
    wanted: Sequence[str] | None = None,
    *,
    text_column: str = "text",
    host_column: str = "source",
    fusion: FusionParams = FusionParams(),
) -> DataFrame:
    """Keep documents with an accepted language in ``wanted`` (any language if ``None``), preserving all columns."""
    key = F.unhex(
        F.sha2(
            F.concat(
                F.sha2(null_to_empty(text_column), 256), null_to_empty(host_column)
            ),
            256,
        )
    )
    predictions = identify_languages(
        documents,
        model,
        [key.alias("key")],
        text=text_column,
        host=host_column,
        fusion=fusion,
    )
    is_target_language = F.col("accepted") & F.col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    return exclude_keys(
        documents, key, predictions.filter(~is_target_language).select("key")
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offsets into that array."""
    data, offsets = raw_bytes(pc.utf8_lower(texts))
    padded = np.insert(
        np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8), offsets, 32
    ).astype(np.uint32)
    letter_positions = np.flatnonzero(padded[1:-1] != 32)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]).take(
        letter_positions
    )
    buckets = (trigrams * np.uint32(0x9E3779B1)) >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), np.searchsorted(
        letter_positions, offsets + np.arange(len(offsets))
    )


def _array_argmax(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _suffix_prior(
    vote_counts: np.ndarray, languages: Sequence[str], trust: float
) -> Column:
    """Return the corpus language distribution, weighted towards the language of the row's country suffix, if any."""
    corpus_prior = vote_counts / vote_counts.sum()
    tld = F.substring_index("suffix", ".", -1)
    country_priors = [
        F.when(
            tld.isin(COUNTRY_SUFFIXES_BY_LANGUAGE[language].split()),
            _double_array_lit((1 - trust) * corpus_prior + trust * one_hot),
        )
        for language, one_hot in zip(languages, np.eye(len(languages)))
        if language in COUNTRY_SUFFIXES_BY_LANGUAGE
    ]
    return F.coalesce(*country_priors, _double_array_lit(corpus_prior))


def _smooth_prior(
    parent_prior: Column, level: str, child_level: str | None, smoothing: float
) -> Column:
    """Update ``parent_prior`` with this level's votes, excluding the child level's (or the row's own at the leaf)."""

    def get_vote_count(level_name, language_index):
        if level_name is None:
            return (language_index == F.col("vote")).cast("int")
        return F.coalesce(
            F.try_element_at(f"{level_name}_votes", language_index), F.lit(0)
        )

    def update_probability(prob, language_index):
        return F.coalesce(
            (
                get_vote_count(level, language_index)
                - get_vote_count(child_level, language_index)
                + smoothing * prob
            )
            / total,
            prob,
        )

    total = (
        F.col(f"{level}_total")
        - (F.col(f"{child_level}_total") if child_level else 1)
        + smoothing
    )
    return F.transform(parent_prior, update_probability)


def _declaration_likelihoods(counts: np.ndarray, fusion: FusionParams) -> Column:
    """Return the row's P(declared | language) per language, from ``counts[text-only prediction, declared]``."""
    prior = fusion.trust * np.eye(len(counts)) + (1 - fusion.trust) / len(counts)
    probs = (counts + fusion.smoothing * prior) / (
        counts.sum(axis=1, keepdims=True) + fusion.smoothing
    )
    probs_by_declaration = F.array(*map(_double_array_lit, probs.T))
    return F.coalesce(
        F.get(probs_by_declaration, F.col("declared").cast("int")),
        _double_array_lit(np.ones(len(counts))),
    )


def _double_array_lit(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<double>")


def _softmax(logs: Column) -> Column:
    def normalise_by(values, agg_func, operation):
        return let(
            values,
            lambda arr: let(
                agg_func(arr),
                lambda agg_value: F.transform(arr, lambda x: operation(x, agg_value)),
            ),
        )

    exp_scores = normalise_by(
        logs, F.array_max, lambda score, max_score: F.exp(score - max_score)
    )
    return normalise_by(
        exp_scores,
        lambda arr: F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x),
        operator.truediv,
    )

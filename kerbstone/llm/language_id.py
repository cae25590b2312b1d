"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, "HeLI", 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Out-of-vocabulary words are
scored by their longest character n-grams, backing off to shorter ones until there is a match. Counts cover all
labelled texts, but the model keeps only the most frequent features per language, so its size is bounded
regardless of corpus size.
"""

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import text_or_empty, workspace
from kerbstone.llm.words import (
    NOT_LETTERS,
    split_lowercase_words,
    iter_chunks,
    concat_ranges,
    run_offsets,
)
from kerbstone.storage.scratch import ScratchSpace, materialise

UNDETERMINED = "und"
MAX_WORDS = 200_000
MAX_NGRAMS = 200_000
MAX_NGRAM_LENGTH = 4
# Longer words are always scored by their n-grams, which bounds the model's size in bytes as well as in entries.
MAX_WORD_LENGTH = 64
MIN_SCORE = 0.5

# The `order` value for whole-word features. An n-gram's order is its length.
_WORD_ORDER = 0
# A feature unseen in a language is treated as this many times rarer than the rarest entry of the same order.
_UNSEEN_PENALTY = 10.0
# Counts are binned on a log scale, so each language has at most a few thousand bins.
_BINS_PER_DOUBLING = 32
# Spark indexes into a string by scanning from the start, so n-grams are extracted from bounded-length segments.
_SEGMENT_PATTERN = ".{1,256}"


def train_language_model(
    labelled_df: DataFrame,
    max_words: int = MAX_WORDS,
    max_ngrams: int = MAX_NGRAMS,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
) -> DataFrame:
    """Train on every `text` with a non-null `lang`, returning `lang`, `order`, `feature` and `log_frequency`.

    The model has at most `max_words` words and `max_ngrams` n-grams, split evenly across languages. Duplicate rows
    are each counted. The model is empty if there are no labelled words.
    """
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    with workspace(labelled_df.sparkSession) as scratch:
        partial_counts_df = texts_df.mapInArrow(
            _count_words, "lang string, feature string, n bigint"
        )
        word_counts_df = scratch.keep(
            partial_counts_df.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        ngram_counts_df = scratch.keep(_count_ngrams(word_counts_df, max_ngram_length))
        word_features_df = word_counts_df.filter(
            F.length("feature") <= MAX_WORD_LENGTH
        ).withColumn("order", F.lit(_WORD_ORDER))
        top_words_df = _select_top_features(word_features_df, max_words, scratch)
        return materialise(
            top_words_df.unionByName(
                _select_top_features(ngram_counts_df, max_ngrams, scratch)
            )
        )


def predict_language(model_df: DataFrame) -> Column:
    """Predict the language of each row's `text`, returning a struct of `lang_pred` and a `score` from 0 to 1.

    The score is the confidence-weighted fraction of words in the predicted language, so mixed-language text and
    unknown scripts score low. Ties go to the first language in code point order. The result is 'und' with score 0
    if the text is null or has no letters, or if the model is empty.
    """
    broadcast_model = model_df.sparkSession.sparkContext.broadcast(
        _index_by_feature(model_df.toArrow())
    )
    pa.default_memory_pool().release_unused()

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(broadcast_model.value)
        for chunk in iter_chunks(pa.record_batch({"text": texts}) for texts in batches):
            yield scorer.predict(chunk["text"])

    return predict(text_or_empty())


def filter_by_language_score(
    docs: DataFrame, model_df: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`."""
    prediction = predict_language(model_df)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_lowercase_words(chunk["text"], NOT_LETTERS)
        labels = chunk["lang"].dictionary_encode()
        n_labels = len(labels.dictionary)
        pair_codes = (
            words.codes.astype(np.int64) * n_labels
            + labels.indices.to_numpy()[words.owners]
        )
        pair_codes, counts = np.unique(pair_codes, return_counts=True)
        word_codes, label_codes = np.divmod(pair_codes, n_labels)
        columns = (
            labels.dictionary.take(label_codes),
            words.vocabulary.take(word_codes),
            counts,
        )
        yield pa.record_batch(list(columns), ["lang", "feature", "n"])


def _count_ngrams(word_counts_df: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count character n-grams once per distinct word, weighted by word frequency. Spaces mark word boundaries."""
    segments = F.regexp_extract_all(
        F.concat(F.lit(" "), "feature", F.lit(" ")), F.lit(_SEGMENT_PATTERN), 0
    )
    return (
        word_counts_df.select("lang", "n", F.explode(segments).alias("piece"))
        .withColumn(
            "order",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(F.lit(max_ngram_length), F.length("piece"))
                )
            ),
        )
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("piece") - F.col("order") + 1)),
        )
        .groupBy(
            "lang",
            "order",
            F.substring("piece", F.col("start"), F.col("order")).alias("feature"),
        )
        .agg(F.sum("n").alias("n"))
        .filter(F.col("feature") != " ")
    )


def _select_top_features(
    counts_df: DataFrame, max_entries: int, scratch: ScratchSpace
) -> DataFrame:
    """Select the most frequent features per language and order, with their log relative frequency in that group.

    Cutoffs come from a histogram of binned counts, which avoids sorting or collecting the vocabulary. Hash-based
    jitter is added to each count so that a cutoff can split equally frequent features.
    """
    jitter = F.pmod(F.xxhash64("feature"), F.lit(1024)) / 1024
    binned_df = counts_df.withColumn(
        "grade", F.floor(F.log2(F.col("n") + jitter) * _BINS_PER_DOUBLING)
    )
    histogram_df = binned_df.groupBy("lang", "order", "grade").agg(
        F.count("*").alias("size"), F.sum("n").alias("n")
    )
    sorted_bins = F.sort_array(
        F.collect_list(F.struct("grade", "size")), asc=False
    ).alias("grades")
    groups_df, n_groups = scratch.keep_counted(
        histogram_df.groupBy("lang", "order").agg(
            F.sum("n").alias("total"), sorted_bins
        )
    )

    def update_cutoff(acc: Column, next_bin: Column) -> Column:
        cumulative_size = acc["size"] + next_bin["size"]
        cutoff = F.when(
            cumulative_size * n_groups <= max_entries, next_bin["grade"]
        ).otherwise(acc["grade"])
        return F.struct(cutoff.alias("grade"), cumulative_size.alias("size"))

    initial_acc = F.struct(F.lit(None), F.lit(0)).cast(
        "struct<grade: bigint, size: bigint>"
    )
    cutoffs_df = groups_df.select(
        "lang",
        "order",
        "total",
        F.aggregate("grades", initial_acc, update_cutoff)["grade"].alias("lowest"),
    )
    top_features_df = binned_df.join(
        scratch.keep(cutoffs_df), ["lang", "order"]
    ).filter(F.col("grade") >= F.col("lowest"))
    return top_features_df.select(
        "lang",
        "order",
        "feature",
        F.log(F.col("n") / F.col("total")).alias("log_frequency"),
    )


def _index_by_feature(model: pa.Table) -> pa.Table:
    """Sort model entries by order and feature, and compute `gain`: log frequency relative to an unseen feature."""
    entries = model.sort_by([("order", "ascending"), ("feature", "ascending")])
    log_freqs = entries["log_frequency"].to_numpy()
    order_offsets = run_offsets(entries["order"].to_numpy())
    gains = (
        log_freqs
        - np.repeat(
            np.minimum.reduceat(log_freqs, order_offsets[:-1]), np.diff(order_offsets)
        )
        + np.log(_UNSEEN_PENALTY)
    )
    return (
        entries.select(["lang", "order", "feature"])
        .append_column("gain", pa.array(gains))
        .combine_chunks()
    )


class _LanguageScorer:
    """Executor-side language scorer. The model entries for feature i are at `_offsets[i]:_offsets[i + 1]`."""

    def __init__(self, entries: pa.Table):
        languages = pc.unique(entries["lang"]).sort()
        self._languages = languages.to_numpy(zero_copy_only=False)
        self._entry_languages = pc.index_in(entries["lang"], languages).to_numpy()
        self._gains, orders, features = (
            entries[name].to_numpy() for name in ("gain", "order", "feature")
        )
        self._longest = int(orders.max(initial=0))
        self._offsets = np.union1d(run_offsets(orders), run_offsets(features))
        features = features[self._offsets[:-1]]
        n_words = np.sum(orders[self._offsets[:-1]] == _WORD_ORDER)
        self._words = dict(zip(features[:n_words], range(n_words), strict=True))
        self._ngrams = dict(
            zip(features[n_words:], range(n_words, len(features)), strict=True)
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if len(self._languages) and has_letter.any():
            labels[has_letter], scores[has_letter] = self._identify(
                texts.filter(has_letter)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_lowercase_words(texts, NOT_LETTERS)
        gains = self._word_gains(words.vocabulary)
        starts = words.offsets[:-1]
        best_lang_ids = np.argmax(
            [np.add.reduceat(lang_gains[words.codes], starts) for lang_gains in gains],
            axis=0,
        )
        odds = np.exp(gains)
        probabilities = odds / odds.sum(axis=0) * gains.any(axis=0)
        return (
            self._languages[best_lang_ids],
            np.add.reduceat(
                probabilities[best_lang_ids[words.owners], words.codes], starts
            )
            / words.counts,
        )

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of gains, using the mean n-gram gain for out-of-vocabulary words."""
        words = vocabulary.to_numpy(zero_copy_only=False)
        word_feature_ids = np.fromiter(
            map(self._words.get, words, repeat(-1)), np.int64, len(words)
        )
        known_indices = np.flatnonzero(word_feature_ids >= 0)
        oov_indices = np.flatnonzero(word_feature_ids < 0)
        ngram_ids = list(map(self._known_ngrams, words[oov_indices]))
        n_features = np.ones(len(words), np.int64)
        n_features[oov_indices] = list(map(len, ngram_ids))
        feature_ids = np.concatenate(
            [
                word_feature_ids[known_indices],
                np.fromiter(chain.from_iterable(ngram_ids), np.int64),
            ]
        )
        word_indices = np.concatenate(
            [known_indices, np.repeat(oov_indices, n_features[oov_indices])]
        )

        n_entries = self._offsets[feature_ids + 1] - self._offsets[feature_ids]
        entry_indices = concat_ranges(self._offsets[feature_ids], n_entries)
        gains = np.zeros((len(self._languages), len(words)))
        np.add.at(
            gains,
            (self._entry_languages[entry_indices], np.repeat(word_indices, n_entries)),
            self._gains[entry_indices],
        )
        return gains / np.maximum(n_features, 1)

    def _known_ngrams(self, word: str) -> list[int]:
        """Return the feature ids of the word's known n-grams at the longest length that has a match."""
        padded = f" {word} "
        for length in range(self._longest, 0, -1):
            ngrams = [
                padded[start : start + length]
                for start in range(len(padded) - length + 1)
            ]
            if feature_ids := [
                feature_id
                for feature_id in map(self._ngrams.get, ngrams)
                if feature_id is not None
            ]:
                return feature_ids
        return []

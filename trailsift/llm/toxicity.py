"""Toxicity scoring based on statistically significant toxic passages.

1. Each word is weighted by its log-odds of appearing in a toxic rather than a clean document. A
   Dirichlet prior shrinks the log-odds of rare words towards zero.
2. A single linear scan finds all maximal scoring segments of a text, so that a short toxic passage
   is not diluted by a long, otherwise clean document.
3. Segment scores follow an extreme-value distribution: in clean text of n words, about
   ``K n exp(-lambda S)`` segments reach a score of S. This expected count is a passage's E-value.
   A document's evidence is the sum of ``-log E`` over its passages with an E-value below 1.
4. Platt scaling converts the evidence to a probability.

The null distribution and the Platt scaling parameters are fitted on out-of-fold scores.

See Monroe, Colaresi and Quinn, "Fightin' words", 2008, and Karlin and Altschul, "Applications and
statistics for multiple high-scoring segments in molecular sequences", 1993.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import union_all, with_computed_columns
from trailsift.llm.batches import map_texts
from trailsift.llm.corpus import field, pack_columns, sanitize_text, unpack_columns
from trailsift.llm.segments import SEGMENTS_SCHEMA, Lexicon, lexicon_words
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.7

_NUM_FOLDS = 5
# A lexicon word needs at least this absolute log-odds, and p < 0.001 in a G-test.
_MIN_LOG_ODDS = 1.0
_MIN_G_STATISTIC = 10.83
# A training text is a near-duplicate if earlier texts share enough of its bottom-k shingle hashes.
_SKETCH_HASHES = 8
_SHARED_HASHES = 4
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text, with parameters ``log K`` and ``lambda``."""

    log_rate: float = 0.0
    decay: float = 1.0

    def surprise(self, segment: Column) -> Column:
        """Return ``-log E`` for a segment in the ``scan`` column."""
        return self.decay * segment["log_odds"] - self.log_rate - F.log("scan.n_words")

    def evidence(self) -> Column:
        """Sum ``-log E`` over the segments with an E-value below 1."""
        return F.aggregate(
            "scan.segments",
            F.lit(0.0),
            lambda acc, segment: acc + F.greatest(self.surprise(segment), F.lit(0.0)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a lexicon, its null distribution and Platt scaling parameters."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_docs: int = 50_000,
        max_words: int = 50_000,
        prior_count: float = 4.0,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityModel":
        """Fit the model on documents whose ID has a label of 0 or 1, using only text features.

        Up to ``max_training_docs`` IDs are sampled by hash, and exact and near-duplicate texts are
        deduplicated. The lexicon keeps the ``max_words`` most discriminative words. The prior adds
        ``prior_count`` pseudo-documents per word, split between the classes in proportion to size.

        An ID with both labels is treated as toxic, and a label applies to all texts with that ID.
        If either class has no examples, the lexicon is empty and every text is scored with the
        smoothed fraction of toxic examples, or 0.5 if there are no examples at all.
        """
        valid_labels = labels.filter(
            F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()
        )
        sampled_labels = (
            valid_labels.groupBy(F.col(id_col).alias("id"))
            .agg((F.max(label_col) == 1).alias("toxic"))
            .orderBy(F.xxhash64("id"), "id")
            .limit(max_training_docs)
        )
        texts = docs.select(
            F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        with scratch_scope(docs.sparkSession):
            sample = _deduplicate_sample(texts.join(F.broadcast(sampled_labels), "id"))
            sample = sample.withColumn("fold", F.pmod(F.hash("id"), F.lit(_NUM_FOLDS)))
            *fold_lexicons, lexicon = _fit_lexicons(sample, max_words, prior_count)
            out_of_fold_scans = materialize(
                union_all(
                    sample.filter(F.col("fold") == fold).select(
                        "toxic", _scan(fold_lexicon, F.col("text"))
                    )
                    for fold, fold_lexicon in enumerate(fold_lexicons)
                )
            )
            null_dist = _fit_null_distribution(out_of_fold_scans.filter("NOT toxic"))
            return cls(
                lexicon, null_dist, *_fit_platt_scaling(out_of_fold_scans, null_dist)
            )

    def score(
        self, docs: DataFrame, text_col: str = "text", max_e_value: float = 0.01
    ) -> DataFrame:
        """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

        Each passage has a character range, its log-odds and an E-value of at most ``max_e_value``.
        Rows are scored independently, and an empty text is treated as having zero evidence.
        """

        def with_e_value(segment: Column) -> Column:
            return segment.withField("e_value", F.exp(-self.chance.surprise(segment)))

        rows = with_computed_columns(
            pack_columns(docs), scan=_scan(self.lexicon, sanitize_text(field(text_col)))
        )
        log_odds = self.intercept + self.slope * F.log1p(self.chance.evidence())
        passages = F.transform("scan.segments", with_e_value)
        return unpack_columns(
            rows,
            score=1 / (1 + F.exp(-log_odds)),
            passages=F.filter(
                passages, lambda passage: passage["e_value"] <= max_e_value
            ),
        )


def _scan(lexicon: Lexicon, text: Column) -> Column:
    return map_texts(SEGMENTS_SCHEMA, lexicon.segments, text).alias("scan")


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier texts so a repeated toxic text cannot bias word weights."""
    row_key = F.struct("id", F.monotonically_increasing_id().alias("row_no"))
    sample = materialize(sample.withColumn("place", row_key))
    tokenized = with_computed_columns(sample, words=F.split("text", r"\s+"))
    shingles = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, _SHINGLE_WORDS))
    )
    sketch = F.slice(F.sort_array(F.array_distinct(shingles)), 1, _SKETCH_HASHES)
    seen_before = F.col("place") > F.min("place").over(Window.partitionBy("hash"))
    duplicates = (
        tokenized.select("place", F.explode(sketch).alias("hash"))
        .select("place", seen_before.alias("is_old"))
        .groupBy("place")
        .agg(F.avg(F.col("is_old").cast("int")).alias("share"))
        .filter(F.col("share") >= _SHARED_HASHES / _SKETCH_HASHES)
    )
    return join_skewed(
        sample, materialize(duplicates.select("place")), ["place"], "anti"
    )


def _fit_lexicons(
    sample: DataFrame, max_words: int, prior_count: float
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all folds, using document frequencies."""
    words = map_texts("words array<string>", lexicon_words, F.col("text"))["words"]
    fold_counts_sql = ", ".join(
        f"struct(count_if(toxic AND fold != {fold}) AS toxic,"
        f" count_if(NOT toxic AND fold != {fold}) AS clean, {fold} AS without)"
        for fold in range(_NUM_FOLDS + 1)
    )
    counts = materialize(
        sample.select("toxic", "fold", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(F.expr(f"array({fold_counts_sql}) AS tallies"))
    ).select("word", F.inline("tallies"))
    totals = counts.groupBy("without").agg(
        F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean")
    )

    def class_fraction(label: str) -> Column:
        return F.col(f"all_{label}") / F.expr("all_toxic + all_clean")

    def smoothed_rate(label: str) -> Column:
        return F.col(label) / class_fraction(label) + prior_count

    def deviance(label: str) -> Column:
        expected = class_fraction(label) * F.expr("toxic + clean")
        return 2 * F.coalesce(F.col(label) * F.log(F.col(label) / expected), F.lit(0.0))

    rank_window = Window.partitionBy("without").orderBy(F.desc("g"), "word")
    vocabulary = (
        counts.join(
            F.broadcast(totals.filter("all_toxic > 0 AND all_clean > 0")), "without"
        )
        .withColumn("log_odds", F.log(smoothed_rate("toxic") / smoothed_rate("clean")))
        .withColumn("g", deviance("toxic") + deviance("clean"))
        .filter((F.abs("log_odds") >= _MIN_LOG_ODDS) & (F.col("g") >= _MIN_G_STATISTIC))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_words)
    )
    # Out-of-vocabulary words need a negative score, or a passage could span any number of them.
    oov_log_odds = F.log(
        _out_of_vocabulary_rate("toxic") / _out_of_vocabulary_rate("clean")
    )
    lexicon_rows = vocabulary.groupBy("without").agg(
        F.sort_array(F.collect_list(F.struct("word", "log_odds"))).alias("entries"),
        F.least(oov_log_odds, -1 / F.first("all_toxic")).alias("others"),
    )
    lexicons = {
        row.without: Lexicon(*zip(*row.entries), row.others)
        for row in lexicon_rows.collect()
    }
    return [lexicons.get(fold, Lexicon()) for fold in range(_NUM_FOLDS + 1)]


def _out_of_vocabulary_rate(label: str) -> Column:
    return 1 - F.sum(label) / (F.first(f"all_{label}") + 1)


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit the exponential tail of the segment scores in clean texts by maximum likelihood.

    One pseudo-observation shrinks the decay towards 1, its theoretical value for true log-odds.
    """
    n_words, n_segments, total_score, min_score = clean_scans.selectExpr(
        "coalesce(sum(scan.n_words), 0)",
        "coalesce(sum(size(scan.segments)), 0)",
        "coalesce(sum(aggregate(scan.segments.log_odds, 0D, (a, b) -> a + b)), 0)",
        "coalesce(min(array_min(scan.segments.log_odds)), 0)",
    ).first()
    decay = (n_segments + 1) / (total_score - n_segments * min_score + 1)
    return NullDistribution(
        math.log((n_segments + 1) / (n_words + 1)) + decay * min_score, decay
    )


def _fit_platt_scaling(
    scans: DataFrame, null_dist: NullDistribution
) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope, using label smoothing to keep them finite."""
    log_evidence = F.round(F.log1p(null_dist.evidence()), 3).alias("strength")
    histogram = (
        scans.groupBy("toxic", log_evidence)
        .count()
        .orderBy("toxic", "strength")
        .collect()
    )
    labels, scores, counts = np.array(histogram, float).reshape(-1, 3).T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack((np.ones_like(scores), scores))

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return counts @ (np.logaddexp(0, margins) - targets * margins)

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * counts * probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (counts * (targets - probabilities))
        )[0]
        while loss(weights + step) >= loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
    return float(weights[0]), float(weights[1])

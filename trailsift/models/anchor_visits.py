"""Predict the probability that a client requests the anchor image from its other images.

The model has two stages. A table of per-image co-occurrence counts, which can grow with the site,
captures each image's association with the anchor. A small logistic regression then combines several
basket-level aggregates of those counts. Neither stage needs a weight vector indexed by image.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import add_optimizer_barrier
from trailsift.models.logistic import LogisticModel
from trailsift.operators.skew import join_skewed
from trailsift.storage import files
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize

_FEATURES = ("mean_confidence", "mean_evidence", "best_confidence", "log_images")

# Pseudo-count of clients used to smooth each image's confidence towards the base rate.
_PRIOR_CLIENTS = 10
_REG_PARAM = 0.01

# Sum in fixed point at this scale so that results do not depend on summation order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class AnchorModel:
    """Classifier that predicts whether a client requests the anchor image.

    ``evidence`` holds the training client counts ``n`` and ``n_with_anchor`` per ``image``.
    """

    evidence: DataFrame
    base_rate: float
    combiner: LogisticModel

    @classmethod
    def fit(cls, baskets: DataFrame) -> "AnchorModel":
        """Fit the model on the output of :func:`build_labelled_baskets`."""
        evidence = materialize(
            baskets.groupBy("image").agg(
                F.count("*").alias("n"), F.count_if("has_anchor").alias("n_with_anchor")
            )
        )
        clients = baskets.select("client", "has_anchor").distinct()
        base_rate = clients.agg(
            (F.count_if("has_anchor") + 1) / (F.count("*") + 2)
        ).first()[0]
        # Leave-one-out counts avoid target leakage and match what unseen clients get at inference.
        leave_one_out = join_skewed(baskets, evidence, ["image"]).withColumns(
            {
                "n": F.col("n") - 1,
                "n_with_anchor": F.col("n_with_anchor")
                - F.col("has_anchor").cast("int"),
            }
        )
        train_df = materialize(_build_basket_features(leave_one_out, base_rate))
        combiner = LogisticModel.fit(train_df, _FEATURES, "has_anchor", _REG_PARAM)
        return cls(evidence, base_rate, combiner)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnchorModel":
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/evidence"),
            float(files.read_text(spark, f"{path}/base_rate.txt")),
            LogisticModel.load(spark, f"{path}/combiner.json"),
        )

    def save(self, path: str) -> None:
        """Save the model to a directory."""
        spark = self.evidence.sparkSession
        OutputFolder(spark, path).write_table("evidence", self.evidence)
        files.write_text(spark, f"{path}/base_rate.txt", repr(self.base_rate))
        self.combiner.save(spark, f"{path}/combiner.json")

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Return each ``client`` with its ``has_anchor`` label and predicted ``probability``."""
        enriched = join_skewed(baskets, self.evidence, ["image"], "left")
        features = _build_basket_features(
            enriched.fillna(0, ["n", "n_with_anchor"]), self.base_rate
        )
        return features.select(
            "client", "has_anchor", self.combiner.probability().alias("probability")
        )


def build_labelled_baskets(hits: DataFrame, anchor: str) -> DataFrame:
    """Materialize each client's distinct non-anchor images, labelled with ``has_anchor``."""
    baskets = add_optimizer_barrier(hits.select("client", "image").distinct())
    is_anchor = F.col("image") == anchor
    anchor_clients = baskets.filter(is_anchor).select(
        "client", F.lit(True).alias("has_anchor")
    )
    labelled = join_skewed(
        baskets.filter(~is_anchor), anchor_clients, ["client"], "left"
    )
    return materialize(labelled.fillna(False, "has_anchor"))


def is_held_out(n_buckets: int = 5) -> Column:
    """Return a deterministic predicate holding out clients in one of ``n_buckets`` hash buckets."""
    return F.crc32(F.col("client").cast("binary")) % n_buckets == 0


def _build_basket_features(baskets: DataFrame, base_rate: float) -> DataFrame:
    confidence = (F.col("n_with_anchor") + _PRIOR_CLIENTS * base_rate) / (
        F.col("n") + _PRIOR_CLIENTS
    )
    raw_confidence = F.coalesce(F.try_divide("n_with_anchor", "n"), F.lit(0.0))

    def fixed_point_mean(col: Column) -> Column:
        return (
            F.sum((col * _FIXED_POINT_SCALE).cast("bigint"))
            / _FIXED_POINT_SCALE
            / F.count("*")
        )

    return baskets.groupBy("client", "has_anchor").agg(
        fixed_point_mean(raw_confidence).alias("mean_confidence"),
        fixed_point_mean(F.log(confidence / (1 - confidence))).alias("mean_evidence"),
        F.max(confidence).alias("best_confidence"),
        F.log(F.count("*")).alias("log_images"),
    )

"""URL recommendations from user and item factors trained on visits with implicit-feedback ALS.

Users with identical URL sets are deduplicated for training and scoring. Few URLs can have
high-norm vectors, because a user's squared scores sum to a bounded loss. The exact top-k search
prunes low-norm vectors, so it scans a decreasing fraction of the URLs as the site grows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import union_all
from trailsift.models.factorization import ImplicitALS
from trailsift.operators.products import find_top_inner_products
from trailsift.operators.sets import SetFamily
from trailsift.operators.similarity import user_sets
from trailsift.operators.skew import join_skewed
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize

# Extra confidence given to an observed visit over a missing one (alpha in implicit ALS).
_VISIT_WEIGHT = 20.0
_REG_PARAM = 0.1

# Each iteration updates both user and item factors. Use :func:`evaluate_holdout_accuracy` to
# check whether more iterations would help.
ALS_ITERATIONS = 5


@dataclass(frozen=True)
class TasteModel:
    """Matrix factorization recommender.

    ``tastes`` holds user factors by ``set_id``; ``traits`` holds item factors by URL ID (``item``).
    """

    tastes: DataFrame
    traits: DataFrame

    @classmethod
    def fit(
        cls,
        users: SetFamily,
        dimensions: int = 48,
        seed: int = 42,
        sweeps: int = ALS_ITERATIONS,
    ) -> "TasteModel":
        """Fit latent factors whose dot product scores a user's preference for a URL."""
        visits = users.items
        if visits.isEmpty():
            empty_vector = F.array().cast("array<float>")
            return cls(
                visits.select("set_id", empty_vector.alias("taste")),
                visits.select("item", empty_vector.alias("trait")),
            )
        user_factors, item_factors = ImplicitALS(
            dimensions, sweeps, _VISIT_WEIGHT, _REG_PARAM, seed
        ).fit(users)
        return cls(
            user_factors.toDF("set_id", "taste"), item_factors.toDF("item", "trait")
        )

    @classmethod
    def by_popularity(cls, users: SetFamily) -> "TasteModel":
        """Build a popularity baseline that scores each URL by its number of users."""
        user_counts = materialize(users.copies)
        weighted_sets = join_skewed(users.blocks, user_counts, ["set_id"])
        by_item = weighted_sets.select(
            F.explode("items").alias("item"), "copies"
        ).groupBy("item")
        return cls(
            user_counts.select("set_id", F.array(F.lit(1.0)).alias("taste")),
            materialize(
                by_item.agg(F.array(F.sum("copies").cast("double")).alias("trait"))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/tastes"), spark.read.parquet(f"{path}/traits")
        )

    def save(self, path: str) -> None:
        """Save the user and item factor tables to a directory."""
        folder = OutputFolder(self.tastes.sparkSession, path)
        folder.write_table("tastes", self.tastes)
        folder.write_table("traits", self.traits)

    def recommend(self, users: SetFamily, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` unvisited URL IDs by ``score``, with their ``position``."""
        top_k = find_top_inner_products(
            queries=self.tastes.selectExpr("set_id AS query", "taste AS vector"),
            items=self.traits.selectExpr("item", "trait AS vector"),
            excluded=users.items.selectExpr("set_id AS query", "item"),
            k=k,
        )
        recs = join_skewed(
            users.members, top_k.withColumnRenamed("query", "set_id"), ["set_id"]
        )
        return recs.selectExpr("owner AS client", "position", "item AS url_id", "score")


def evaluate_holdout_accuracy(
    visits: DataFrame, k: int = 10, n_buckets: int = 7, sweeps: int = ALS_ITERATIONS
) -> DataFrame:
    """Report recall@k for each ``method``: the ALS model and the popularity baseline.

    Holds out the distinct visits in one of ``n_buckets`` hash buckets and trains on the rest.
    """
    is_holdout = F.pmod(F.xxhash64("client", "url_id"), F.lit(n_buckets)) == 0
    visits = materialize(visits.select("client", "url_id"))
    users = user_sets(visits.filter(~is_holdout), stored=True)
    clients = users.members.select(F.col("owner").alias("client"))
    holdout = visits.filter(is_holdout).distinct()
    holdout = materialize(join_skewed(holdout, clients, ["client"], "semi"))

    def evaluate_model(method: str, model: TasteModel) -> DataFrame:
        ground_truth = holdout.withColumn("was_hidden", F.lit(True))
        joined = model.recommend(users, k).join(
            ground_truth, ["client", "url_id"], "full"
        )
        return joined.agg(
            F.lit(method).alias("method"),
            F.count("position").alias("n_recommended"),
            F.count("was_hidden").alias("n_hidden"),
            F.count_if(F.col("position").isNotNull() & F.col("was_hidden")).alias(
                "n_found"
            ),
        )

    als_model = TasteModel.fit(users, sweeps=sweeps)
    models = {"taste": als_model, "popularity": TasteModel.by_popularity(users)}
    counts = union_all(
        evaluate_model(method, model) for method, model in models.items()
    )
    return counts.withColumn("recall", F.try_divide("n_found", "n_hidden"))

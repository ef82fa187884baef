"""Jobs that compare users by their URL sets. All similarity scores are Jaccard similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.operators import similarity, urls
from trailsift.operators.minhash import MinHash
from trailsift.operators.setjoin import find_similar_sets
from trailsift.operators.similarity import IDENTICAL_SCORE, MIN_SET_SIZE, NEAR_DUPLICATE
from trailsift.plans.inputs import SiteData, read_dictionary, to_visits
from trailsift.sources.scans import read_lines
from trailsift.storage import files
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize


def write_similar_users(
    spark: SparkSession,
    log_path: str,
    dictionary_path: str,
    output_dir: str | None,
    seed: int = MinHash.seed,
    num_hashes: int = MinHash.num_hashes,
    band_size: int = MinHash.band_size,
    min_urls: int = MIN_SET_SIZE,
    k: int = 1000,
    identical_score: float = IDENTICAL_SCORE,
) -> DataFrame:
    """Return the ``k`` most similar user pairs among those that share an LSH band.

    Writes ``similar_users`` as TSV: the similarity and both users, most similar first.
    """
    visits = to_visits(
        read_lines(spark, log_path), read_dictionary(spark, dictionary_path)
    )
    users = similarity.user_sets(visits, min_urls)
    candidates = MinHash(seed, num_hashes, band_size).top_candidates(users, k)
    top_pairs = materialize(
        similarity.select_top_user_pairs(users.members, candidates, k, identical_score)
    )
    OutputFolder(spark, output_dir).write_tsv(
        "similar_users",
        top_pairs.withColumn("shown", F.bround("jaccard", 5).cast("decimal(20, 5)")),
        ["shown", "user_a", "user_b"],
        order=similarity.similarity_order(),
    )
    return top_pairs


def similar_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a data folder's 1,000 most similar user pairs, approximated with MinHash LSH."""
    data = SiteData(spark, data_dir)
    return write_similar_users(
        spark, data.locate("access_log"), data.locate("url_dictionary"), output_dir
    )


def user_url_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_urls: int = MIN_SET_SIZE,
) -> DataFrame:
    """Write each active user's sorted set of URL IDs to the ``user_url_sets`` table."""
    url_sets = urls.collect_url_sets(SiteData(spark, data_dir).visits(), min_urls)
    return OutputFolder(spark, output_dir).write_table("user_url_sets", url_sets)


def url_dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic per URL, including URLs missing from the dictionary or never requested."""
    data = SiteData(spark, data_dir)
    return urls.compute_url_traffic(data.requests_with("url"), data.dictionary())


def minhash_signatures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = MinHash.seed,
) -> DataFrame:
    """Write each user's MinHash signature to ``minhash_signatures`` for similarity estimation.

    Also saves the hash functions to ``minhash.json``, so new users can get compatible signatures.
    """
    minhash = MinHash(seed)
    output = OutputFolder(spark, output_dir)
    signatures = similarity.compute_user_signatures(
        SiteData(spark, data_dir).users(), minhash
    )
    stored_signatures = output.write_table("minhash_signatures", signatures)
    files.write_text(spark, output.path_of("minhash.json"), minhash.to_json())
    return stored_signatures


def lsh_candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    seed: int = MinHash.seed,
    band_size: int = MinHash.band_size,
) -> DataFrame:
    """Return all LSH candidate user pairs with non-identical sets, and their exact overlap."""
    users = SiteData(spark, data_dir).users()
    pairs = similarity.expand_to_user_pairs(
        users, MinHash(seed, band_size=band_size).candidates(users)
    )
    size_exprs = (
        "int(size_a) AS n_a",
        "int(size_b) AS n_b",
        "int(n_common) AS n_common",
    )
    return pairs.selectExpr("user_a", "user_b", *size_exprs, "jaccard")


def lsh_band_tuning(
    spark: SparkSession, data_dir: str, seed: int = MinHash.seed
) -> DataFrame:
    """Measure the recall of similar pairs at each LSH band size, for tuning."""
    return similarity.evaluate_band_recall(
        SiteData(spark, data_dir).users(), MinHash(seed)
    )


def similar_user_pairs_exact(
    spark: SparkSession, data_dir: str, threshold: Fraction = NEAR_DUPLICATE
) -> DataFrame:
    """Find all user pairs with similarity of at least ``threshold``, excluding identical sets."""
    users = SiteData(spark, data_dir).users()
    return similarity.expand_to_user_pairs(
        users, find_similar_sets(users, threshold)
    ).selectExpr(
        "user_a",
        "user_b",
        "int(n_common) AS n_common",
        "int(n_union) AS n_union",
        "jaccard",
    )


def top_similar_users_exact(
    spark: SparkSession, data_dir: str, k: int = 1000
) -> DataFrame:
    """Find the exact ``k`` most similar user pairs, the ground truth for :func:`similar_users`."""
    return similarity.find_exact_top_user_pairs(SiteData(spark, data_dir).users(), k)


def identical_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users with identical URL sets, such as bots and display screens."""
    return similarity.find_identical_groups(SiteData(spark, data_dir).users())


def similar_user_clusters(
    spark: SparkSession, data_dir: str, threshold: Fraction = NEAR_DUPLICATE
) -> DataFrame:
    """Cluster similar users, such as one visitor's IP addresses, into connected components."""
    return similarity.find_user_clusters(SiteData(spark, data_dir).users(), threshold)


def nearest_users(
    spark: SparkSession, data_dir: str, k: int = 5, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find each user's ``k`` nearest neighbours with similarity of at least ``threshold``."""
    return similarity.find_nearest_neighbours(
        SiteData(spark, data_dir).users(), k, threshold
    )


def recommend_urls(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    threshold: Fraction = NEAR_DUPLICATE,
) -> DataFrame:
    """Recommend URLs that each user has not visited but highly similar users have."""
    return similarity.recommend_from_neighbours(
        SiteData(spark, data_dir).users(), k, threshold
    )


def similar_urls(
    spark: SparkSession, data_dir: str, threshold: Fraction = NEAR_DUPLICATE
) -> DataFrame:
    """Find URLs with nearly identical client sets, such as a page and its images."""
    return similarity.find_similar_audiences(
        SiteData(spark, data_dir).visits(), threshold
    )

"""Jobs that train a model, save it, and run inference with the saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import create_empty_df
from trailsift.models import ability, anchor_visits, kmeans, linear, risk
from trailsift.models.anchor_visits import AnchorModel
from trailsift.models.logistic import LogisticModel
from trailsift.models.recommender import (
    ALS_ITERATIONS,
    TasteModel,
    evaluate_holdout_accuracy,
)
from trailsift.operators import attempts, prediction
from trailsift.operators.attempts import (
    ASSIGNMENT_KEYS,
    FULL_MARKS,
    NO_MARKS,
    RANK_FEATURES,
)
from trailsift.operators.covisits import ANCHOR
from trailsift.operators.profiles import ENROLMENT_KEYS
from trailsift.operators.skew import join_skewed
from trailsift.plans.course import STAFF_IDS, publish_class_rankings
from trailsift.plans.inputs import CourseData, SiteData
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize

WEIGHTS_FILE = "exam_weights.txt"

_FIT_REPORT_SCHEMA = (
    "feature string, position int, weight double, n_train bigint, rmse double"
)
_RANKING_SCHEMA = (
    "class_id string, position int, student_id string, score double, imputed boolean"
)


def fit_exam_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_cohort: int = 2013,
) -> DataFrame:
    """Fit a linear model that predicts exam scores from homework profiles.

    Writes ``exam_weights.txt``, which the class-ranking job takes as its ``weights_file``.
    If there are no training rows, both the returned DataFrame and the file are empty.
    """
    training_df = materialize(
        CourseData(spark, data_dir, training_cohort).sound_training_rows()
    )
    weights = linear.fit_weights(training_df, RANK_FEATURES, "exam_score")
    linear.save_weights(
        spark, OutputFolder(spark, output_dir).path_of(WEIGHTS_FILE), weights or ()
    )
    if weights is None:
        return create_empty_df(spark, _FIT_REPORT_SCHEMA)
    return linear.build_fit_report(training_df, RANK_FEATURES, "exam_score", weights)


def fit_and_rank_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_cohort: int = 2013,
    prediction_cohort: int = 2014,
    exclude_ids: Sequence[str] = STAFF_IDS,
) -> DataFrame:
    """Train on one cohort's homework and exams, and publish class rankings for another."""
    output = OutputFolder(spark, output_dir, prediction_cohort)
    if fit_exam_weights(spark, data_dir, output.path, training_cohort).isEmpty():
        return create_empty_df(spark, _RANKING_SCHEMA)
    weights = linear.load_weights(spark, output.path_of(WEIGHTS_FILE))
    data = CourseData(spark, data_dir, prediction_cohort)
    scores = materialize(prediction.score_profiles(data.profiles(), weights))
    ranking = prediction.rank_classes(scores, data.classes(), exclude_ids)
    return publish_class_rankings(output, ranking).drop("cohort")


def cross_validate_exam_model(
    spark: SparkSession,
    data_dir: str,
    training_cohort: int = 2013,
    penalty_exps: Sequence[int] = (-4, -3, -2, -1),
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate the exam model on held-out classes for several regularization strengths."""
    training_df = materialize(
        CourseData(spark, data_dir, training_cohort).sound_training_rows()
    )
    return linear.cross_validate(
        training_df, RANK_FEATURES, "exam_score", "class_id", penalty_exps, n_folds
    )


def at_risk_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_cohort: int = 2013,
) -> DataFrame:
    """Predict each student's probability of finishing in the bottom quartile of exam results.

    Writes the model to ``risk_model.json``.
    """
    data = CourseData(spark, data_dir)
    labelled_df = materialize(
        risk.with_risk_labels(materialize(data.profiles()), data.exam_scores())
    )
    model_path = OutputFolder(spark, output_dir).path_of("risk_model.json")
    risk.fit_risk_model(labelled_df, RANK_FEATURES, training_cohort).save(
        spark, model_path
    )
    probability = LogisticModel.load(spark, model_path).probability()
    return labelled_df.select(*ENROLMENT_KEYS, "at_risk", probability.alias("risk"))


def fit_student_ability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Estimate ability on a common scale for students who were assigned different exercises.

    Fits student ability and exercise easiness effects to first-attempt grades from 1 to 99 on
    programming assignments. Writes the table ``ability_effects``.
    """
    data = CourseData(spark, data_dir, cohort)
    assignments = materialize(data.assignments())
    histories = attempts.aggregate_histories(
        attempts.filter_by_exercise_type(data.submissions(), assignments)
    )
    partial_credit_df = histories.filter(
        F.col("first_grade").between(NO_MARKS + 1, FULL_MARKS - 1)
    )
    grades = join_skewed(
        partial_credit_df, assignments, ASSIGNMENT_KEYS
    ).withColumnRenamed("first_grade", "grade")
    effects = ability.fit_effects(grades)
    return data.output_folder(output_dir).write_table("ability_effects", effects)


def cluster_student_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Segment student profiles into ``k`` k-means clusters, numbered from weakest to strongest.

    Writes ``profile_centres``: each cluster's size and centroid.
    """
    profiles = materialize(CourseData(spark, data_dir).profiles())
    clustered_df = kmeans.fit_clusters(profiles, RANK_FEATURES, k).assign(profiles)
    centroids = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("n"),
        *(F.avg(feature).alias(feature) for feature in RANK_FEATURES)
    )
    OutputFolder(spark, output_dir).write_table("profile_centres", centroids)
    return clustered_df.select(*ENROLMENT_KEYS, "cluster", "distance")


def anchor_visit_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor: str = ANCHOR,
) -> DataFrame:
    """Train an anchor-visit classifier on 80% of clients and predict on the held-out 20%.

    Writes the model to ``anchor_model``.
    """
    baskets = anchor_visits.build_labelled_baskets(
        SiteData(spark, data_dir).image_hits(), anchor
    )
    is_held_out = anchor_visits.is_held_out()
    model_path = OutputFolder(spark, output_dir).path_of("anchor_model")
    AnchorModel.fit(baskets.filter(~is_held_out)).save(model_path)
    return AnchorModel.load(spark, model_path).predict(baskets.filter(is_held_out))


def learned_url_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    sweeps: int = ALS_ITERATIONS,
) -> DataFrame:
    """Train an ALS model on visits and recommend ``k`` unvisited URLs to each user.

    Fits the latent factors for ``sweeps`` iterations and writes them to ``taste_model``.
    """
    users = SiteData(spark, data_dir).users()
    model_path = OutputFolder(spark, output_dir).path_of("taste_model")
    TasteModel.fit(users, sweeps=sweeps).save(model_path)
    return TasteModel.load(spark, model_path).recommend(users, k)


def recommender_holdout_accuracy(
    spark: SparkSession, data_dir: str, k: int = 10, sweeps: int = ALS_ITERATIONS
) -> DataFrame:
    """Evaluate the ALS recommender against a popularity baseline on held-out visits."""
    return evaluate_holdout_accuracy(
        SiteData(spark, data_dir).visits(), k, sweeps=sweeps
    )

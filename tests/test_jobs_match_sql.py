"""Test every job with an exact result against its reference SQL on sample and edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from trailsift.plans import (
    chain,
    course,
    coursework,
    covisitation,
    customers,
    ingest,
    similarity,
    streams,
    updates,
)
from trailsift.plans.sql import statement

STATEMENTS = {
    customers.frequent_customers: "frequent_customers",
    customers.frequent_customers_from_orders: "frequent_customers_from_orders",
    customers.customer_name_conflicts: "customer_name_conflicts",
    ingest.ingest_order_records: "typed_orders",
    ingest.ingest_access_log: "requests",
    ingest.ingest_url_dictionary: "url_lookup",
    ingest.ingest_submission_log: "submissions",
    ingest.ingest_submission_files: "archived_submissions",
    ingest.ingest_classes: "classes",
    ingest.ingest_exams: "exams",
    ingest.ingest_homework: "homework",
    ingest.typed_assignments: "typed_assignments",
    ingest.input_quality_report: "input_quality",
    ingest.course_reference_audit: "dangling_ids",
    ingest.unrostered_students: "unrostered_students",
    covisitation.covisit_confidence: "covisit_confidence",
    covisitation.covisit_confidence_daily: "covisit_confidence_daily",
    covisitation.covisit_confidence_by_session: "covisit_confidence_by_session",
    covisitation.next_page_transitions: "page_transitions",
    covisitation.image_baskets: "image_baskets",
    covisitation.covisit_matrix: "covisit_matrix",
    covisitation.related_images: "related_images",
    covisitation.frequent_image_sets: "frequent_image_sets",
    covisitation.anchor_rules: "anchor_rules",
    similarity.user_url_sets: "user_url_sets",
    similarity.url_dictionary_coverage: "url_dictionary_coverage",
    similarity.similar_user_pairs_exact: "similar_user_pairs_exact",
    similarity.top_similar_users_exact: "top_similar_users_exact",
    similarity.identical_user_groups: "identical_user_groups",
    similarity.similar_user_clusters: "similar_user_clusters",
    similarity.nearest_users: "nearest_users",
    similarity.recommend_urls: "recommend_urls",
    similarity.similar_urls: "similar_urls",
    course.submission_rank_features: "rank_features",
    course.student_profiles: "student_profiles",
    course.exam_scores: "exam_scores",
    course.training_set: "training_set",
    course.predict_class_ranking: "class_rankings",
    chain.run_course_jobs: "course_stage_counts",
    coursework.attempt_history: "attempt_history",
    coursework.attempt_summary: "attempt_summary",
    coursework.suspect_history_rates: "suspect_history_rates",
    coursework.copy_suspect_pairs: "copy_suspect_pairs",
    coursework.copy_suspect_rings: "copy_suspect_rings",
    coursework.homework_gradebook: "homework_gradebook",
    coursework.deadline_compliance: "deadline_compliance",
    coursework.assignment_difficulty: "assignment_difficulty",
    coursework.exam_score_breakdown: "exam_score_breakdown",
    coursework.student_profiles_as_of: "student_profiles_as_of",
    coursework.ranking_accuracy: "ranking_accuracy",
    coursework.feature_label_report: "feature_label_report",
    updates.upsert_customer_year_counts: "customer_year_counts",
    updates.upsert_best_grades: "best_attempts",
    updates.merge_submission_sources: "current_submissions",
    updates.refresh_rank_features: "rank_changes",
    updates.refresh_similar_pairs: "similar_pair_changes",
    streams.stream_frequent_customers: "frequent_customers",
    streams.stream_covisit_confidence: "covisit_confidence",
    streams.stream_image_traffic: "hourly_image_traffic",
    streams.stream_client_sessions: "client_sessions",
    streams.stream_active_users: "active_users",
    streams.stream_land_submissions: "distinct_submissions",
    streams.stream_attempt_summary: "attempt_summary",
    streams.stream_exam_leaderboard: "exam_leaderboards",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir):
    """Yield a future for each selected job's SQL comparison. Query planning dominates the runtime
    on small tables, so several jobs run concurrently."""

    def compare(job):
        return assert_matches_sql(
            job(spark, sample_dir), statement(STATEMENTS[job]), sample_dir
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    jobs = (item.callspec.params["job"] for item in selected)
    yield {job: pool.submit(compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    n_rows = comparisons[job].result()
    assert n_rows > 0

-- uses: exam_scores
SELECT cohort, class_id,
       (row_number() OVER (PARTITION BY cohort, class_id ORDER BY exam_rank))::INTEGER AS position,
       student_id, exam_score
FROM exam_scores
QUALIFY position <= 10

-- uses: student_profiles exam_scores
SELECT student_profiles.*, exam_rank, exam_score
FROM student_profiles JOIN exam_scores USING (cohort, student_id, class_id)

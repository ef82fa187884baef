-- uses: exam_points
SELECT cohort, student_id, class_id, sum(points)::DOUBLE AS exam_score,
       row_number() OVER (PARTITION BY cohort ORDER BY sum(points) DESC, student_id, class_id) - 1
           AS exam_rank
FROM exam_points
GROUP BY cohort, student_id, class_id

-- uses: exam_points
SELECT cohort, class_id, student_id, exam_id, count(*) AS n_graded,
       sum(if(exercise_type = 'PROBLEM_TYPE_PROGRAMMING', points, 0))::DOUBLE AS programming_points,
       sum(if(exercise_type = 'PROBLEM_TYPE_SINGLE_CHOICE', points, 0))::DOUBLE AS choice_points,
       sum(if(exercise_type IN ('PROBLEM_TYPE_PROGRAMMING', 'PROBLEM_TYPE_SINGLE_CHOICE'),
              0, points))::DOUBLE AS other_points
FROM exam_points
GROUP BY ALL

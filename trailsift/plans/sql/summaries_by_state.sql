-- uses: attempts_by_state
SELECT state, cohort, student_id, assignment_id, max(grade) AS best_grade,
       max(attempt_no) FILTER (is_finishing) AS attempts_to_finish,
       min(submit_time) AS first_time,
       max(submit_time) FILTER (is_finishing) AS finish_time,
       first(grade ORDER BY attempt_no) AS first_grade,
       list_avg(list(grade ORDER BY attempt_no)[1:attempts_to_finish]) AS mean_grade_to_finish,
       coalesce(list(grade ORDER BY attempt_no)[2], first_grade) AS second_grade
FROM attempts_by_state
GROUP BY state, cohort, student_id, assignment_id

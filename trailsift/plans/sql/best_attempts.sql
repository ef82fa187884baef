-- uses: submissions
SELECT cohort, student_id, assignment_id, max(grade) AS best_grade,
       first(submit_time ORDER BY grade DESC, submit_time) AS best_time, count(*) AS n_submissions
FROM submissions
GROUP BY ALL

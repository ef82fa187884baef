-- uses: submissions roster_lines
SELECT cohort, student_id, count(DISTINCT assignment_id) AS n_assignments,
       count(*) AS n_submissions,
       (SELECT min(r.student_id) FROM roster_lines r
        WHERE r.cohort = s.cohort
          AND ltrim(trim(r.student_id, E' \t\n\x0B\f\r'), '0')
              = ltrim(trim(s.student_id, E' \t\n\x0B\f\r'), '0')) AS listed_as
FROM submissions s ANTI JOIN roster_lines USING (cohort, student_id)
GROUP BY cohort, student_id

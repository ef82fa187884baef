-- uses: histories typed_assignments
SELECT cohort, assignment_id,
       count(*) FILTER (finish_time <= least(soft_due, hard_due)) AS n_on_time,
       count(*) FILTER (finish_time > soft_due AND finish_time <= hard_due) AS n_grace,
       count(*) FILTER (finish_time > hard_due) AS n_overdue
FROM typed_assignments LEFT JOIN histories USING (cohort, assignment_id)
WHERE hard_due IS NOT NULL AND soft_due IS NOT NULL
GROUP BY ALL

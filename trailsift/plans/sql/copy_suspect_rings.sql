-- uses: copy_suspect_pairs
WITH RECURSIVE links AS (
    SELECT cohort, student_a AS student_id, student_b AS partner FROM copy_suspect_pairs
    UNION ALL
    SELECT cohort, student_b, student_a FROM copy_suspect_pairs
), reached(cohort, student_id, other) AS (
    SELECT cohort, student_id, student_id FROM links
    UNION
    SELECT r.cohort, r.student_id, partner
    FROM reached r JOIN links l ON l.cohort = r.cohort AND l.student_id = other
)
SELECT cohort, student_id, min(other) AS ring_id, count(DISTINCT other) AS ring_size,
       count(DISTINCT partner) AS n_partners
FROM reached JOIN links USING (cohort, student_id)
GROUP BY ALL

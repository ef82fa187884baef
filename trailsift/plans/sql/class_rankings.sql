-- uses: student_profiles roster_lines
WITH entries AS (
    SELECT cohort, class_id, student_id, NULL AS roster_place, false AS imputed,
           r_finish * 16.032989 + r_first_grade * 26.104059 + r_mean_grade * -7.077603
               + r_attempts * 4.129807 + r_start * 17.625877 + r_debug_time * 9.693184
               + r_second_grade * -0.755491 AS score
    FROM student_profiles
    UNION ALL
    SELECT cohort, class_id, student_id, roster_place, true, 0
    FROM roster_lines
    SEMI JOIN student_profiles in_class USING (cohort, class_id)
    ANTI JOIN student_profiles own USING (cohort, class_id, student_id)
)
SELECT cohort, class_id,
       (row_number() OVER (PARTITION BY cohort, class_id
                           ORDER BY round(score, 9) DESC, imputed, roster_place, student_id))
           ::INTEGER AS position,
       student_id, score, imputed
FROM entries
WHERE student_id <> '2494'

-- uses: profiles_by_state
SELECT cohort, try_cast(state AS DATE) AS as_of, * EXCLUDE (state, cohort)
FROM profiles_by_state
WHERE as_of IS NOT NULL

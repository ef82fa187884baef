-- uses: attempts_by_state
SELECT * EXCLUDE (state) FROM attempts_by_state WHERE state = 'whole'

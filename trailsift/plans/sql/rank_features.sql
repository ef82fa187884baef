-- uses: ranks_by_state
SELECT * EXCLUDE (state) FROM ranks_by_state WHERE state = 'whole'

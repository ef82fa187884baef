-- uses: summaries_by_state
SELECT * EXCLUDE (state) FROM summaries_by_state WHERE state = 'whole'

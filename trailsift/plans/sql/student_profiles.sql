-- uses: profiles_by_state
SELECT * EXCLUDE (state) FROM profiles_by_state WHERE state = 'whole'

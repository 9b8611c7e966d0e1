-- uses: call_awards
SELECT * EXCLUDE (cleaned_rank) FROM call_awards

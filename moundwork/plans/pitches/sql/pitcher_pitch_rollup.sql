-- uses: attributed_rows_in_range as feed, pitch_profiles
SELECT * FROM pitch_profiles

-- uses: attributed_rows as feed, pitch_profiles
SELECT * FROM pitch_profiles

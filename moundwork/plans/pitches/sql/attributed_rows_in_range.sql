-- uses: attributed_rows
SELECT * FROM attributed_rows WHERE game_date BETWEEN DATE '2024-04-01' AND DATE '2025-09-30'

-- uses: request_cache_lookup, board_cards
SELECT l.board_id, requested_at::DATE AS view_date, pitcher, line, count(DISTINCT request_id) AS view_count,
    min(requested_at) AS first_shown, max(requested_at) AS last_shown
FROM request_cache_lookup l JOIN board_requests USING (request_id) JOIN board_cards USING (snapshot_id)
WHERE status = 'fresh'
GROUP BY ALL

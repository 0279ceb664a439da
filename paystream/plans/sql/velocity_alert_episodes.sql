SELECT card_id, min(window_start) AS episode_start, max(window_end) AS episode_end, CAST(count(*) AS BIGINT) AS windows,
    max(txn_count_in_window) AS peak_count FROM (
    SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY window_start, window_end ROWS UNBOUNDED PRECEDING) AS episode FROM (
        SELECT *, CASE WHEN prev_end IS NULL OR window_start > prev_end THEN 1 ELSE 0 END AS starts FROM (
            SELECT *, max(window_end) OVER (PARTITION BY card_id ORDER BY window_start, window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
            FROM velocity_alerts)))
GROUP BY card_id, episode

-- needs: history_before_anchor
SELECT user_id, t0, count(DISTINCT tx_id) AS tx_count FROM history_before_anchor GROUP BY ALL HAVING tx_count >= 2

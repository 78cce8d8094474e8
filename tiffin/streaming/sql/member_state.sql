-- uses: latest_balances, latest_ranks
SELECT user_id, balance, reported_at AS balance_ts, rank_id, rank_ts
FROM latest_balances FULL JOIN latest_ranks USING (user_id)

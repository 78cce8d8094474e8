-- uses: latest_balances, bonus_lines
SELECT reported.user_id, balance AS reported_balance,
       coalesce(sum(bonus_grant), 0)::DECIMAL(14, 2) AS granted,
       coalesce(sum(bonus_payment), 0)::DECIMAL(14, 2) AS spent,
       (balance - coalesce(sum(bonus_grant - bonus_payment), 0))::DECIMAL(14, 2) AS difference
FROM latest_balances AS reported
LEFT JOIN bonus_lines ON bonus_lines.user_id = reported.user_id AND event_ts <= reported_at
GROUP BY reported.user_id, balance

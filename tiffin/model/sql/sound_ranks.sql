SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks
WHERE length(name) <= 2048 AND bonus_percent IS NOT NULL AND min_payment_threshold IS NOT NULL

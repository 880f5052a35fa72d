-- The stored history, unchanged.
SELECT portfolio_id, day, total_value, total_profit FROM history

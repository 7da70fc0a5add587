SELECT exercise_id, sum(bonus)::DECIMAL(18, 2) AS total_bonus FROM awarded_bonuses GROUP BY 1

-- The history lines that break a rule.
-- uses: judged_history
SELECT * FROM judged_history WHERE failed_rules <> ''

-- The distinct awards in the stored facts.
SELECT DISTINCT player_id, team_id, description, all_nba_team_number, season, award_type, award_subtype1, award_subtype2
FROM stored_facts

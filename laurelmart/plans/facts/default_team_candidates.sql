-- Every award in a listed player's earliest answer as a fact row, and whether the row is too long.
-- uses: earliest_calls, call_awards
WITH first_teams AS (
    SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY lower(full_name) ORDER BY id) = 1
), candidates AS (
    SELECT row_number() OVER (ORDER BY a.player_id, entry_no) AS id,
           a.player_id, p.first_name, p.last_name, p.is_active,
           coalesce(t.id, 0) AS team_id,
           if(t.id IS NULL, '-', t.full_name) AS team,
           if(t.id IS NULL, '-', t.abbreviation) AS team_abb,
           if(t.id IS NULL, '-', t.city) AS team_city,
           if(t.id IS NULL, '-', t.state) AS team_state,
           coalesce(t.year_founded, 0) AS team_year_founded,
           description,
           if(contains(a.all_nba_team_number, '.'), 0, cleaned_rank) AS all_nba_team_number,
           season, award_type, subtype1 AS award_subtype1, subtype2 AS award_subtype2,
           t.id IS NULL AS defaulted
    FROM call_awards a
    SEMI JOIN earliest_calls USING (response_id)
    JOIN (SELECT DISTINCT * FROM players) p ON p.id = a.player_id
    LEFT JOIN first_teams t ON lower(t.full_name) = lower(a.team)
)
SELECT *,
       greatest(strlen(first_name), strlen(last_name), strlen(team_city), strlen(team_state), 0) > 100
       OR greatest(strlen(team), strlen(description), 0) > 256
       OR greatest(strlen(award_type), strlen(award_subtype1), strlen(award_subtype2), 0) > 25
       OR greatest(strlen(team_abb), strlen(season), 0) > 10 AS refused
FROM candidates

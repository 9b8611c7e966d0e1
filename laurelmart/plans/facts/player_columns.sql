-- One row per player, as the fact table shows it.
SELECT DISTINCT id AS player_id, first_name AS player_fst_name, last_name AS player_lst_name,
                is_active AS player_is_active
FROM players

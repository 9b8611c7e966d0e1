-- The merged facts, without their new ids.
-- uses: fact_full_rebuild, stored_against_rebuild
WITH lowest AS (
    SELECT grain, id AS previous_id, bool_or(is_current) AS kept, max(fh_proceso) FILTER (is_current) AS kept_since
    FROM (SELECT * FROM stored_against_rebuild QUALIFY id = min(id) OVER (PARTITION BY grain))
    GROUP BY ALL
)
SELECT e.* REPLACE (if(kept, kept_since, fh_proceso) AS fh_proceso), previous_id,
       CASE WHEN previous_id IS NULL THEN 'inserted' WHEN kept THEN 'kept' ELSE 'updated' END AS merge_action
FROM fact_full_rebuild e
LEFT JOIN lowest ON grain = json_array(player_id, team_id, description, all_nba_team_number, season, award_type,
                                       award_subtype1, award_subtype2)

-- uses: team_columns
WITH shared AS (
    SELECT team AS team_text, count(*) AS team_count, min(team_id) AS first_team_id, max(team_id) AS last_team_id
    FROM team_columns WHERE team IS NOT NULL GROUP BY team HAVING count(*) > 1
)
SELECT shared.*, coalesce(n, 0) AS award_rows, award_rows * (team_count - 1) AS extra_rows
FROM shared LEFT JOIN (SELECT upper(team) AS team_text, count(*) AS n FROM raw_awards GROUP BY ALL) USING (team_text)

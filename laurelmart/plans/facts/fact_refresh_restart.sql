-- uses: parsed_calls, call_facts
WITH applied AS (
    SELECT CAST(date_trunc('month', requested_at) AS DATE) AS batch_month, player_id, response_id
    FROM parsed_calls WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY batch_month, player_id ORDER BY requested_at DESC, response_id DESC) = 1
), moves AS (
    SELECT batch_month, player_id, coalesce(built.n, 0) AS added,
           coalesce(lag(coalesce(built.n, 0)) OVER (PARTITION BY player_id ORDER BY batch_month), held.n, 0) AS deleted
    FROM applied
    LEFT JOIN (SELECT response_id, count(*) AS n FROM call_facts GROUP BY ALL) built USING (response_id)
    LEFT JOIN (SELECT player_id, count(*) AS n FROM stored_facts GROUP BY ALL) held USING (player_id)
), months AS (
    SELECT batch_month, count(player_id) AS players_refreshed,
           coalesce(sum(deleted), 0)::BIGINT AS rows_deleted, coalesce(sum(added), 0)::BIGINT AS rows_added
    FROM (SELECT DISTINCT CAST(date_trunc('month', requested_at) AS DATE) AS batch_month FROM api_responses)
    LEFT JOIN moves USING (batch_month)
    GROUP BY batch_month
)
SELECT *,
       ((SELECT count(*) FROM stored_facts) + sum(rows_added - rows_deleted) OVER (ORDER BY batch_month))::BIGINT
           AS rows_after
FROM months

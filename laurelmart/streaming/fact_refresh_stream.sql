-- However the answers arrive, the facts end as after one refresh. Ids are left out.
-- uses: fact_refresh_by_player
SELECT * FROM fact_refresh_by_player

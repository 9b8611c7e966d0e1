-- However the awards arrive, the facts end as after a rebuild. Ids are left out.
-- uses: fact_full_rebuild
SELECT * FROM fact_full_rebuild

-- The raw awards, each with what its id, rank and dates read as.
SELECT *,
       CASE WHEN regexp_full_match(person_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(person_id AS BIGINT) END AS player_id,
       TRY_CAST(regexp_extract(all_nba_team_number, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS INT) AS rank_or_null,
       coalesce(rank_or_null, 0) AS cleaned_rank,
       CASE WHEN regexp_full_match(award_month, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND award_month NOT LIKE '0000%' THEN TRY_CAST(award_month AS TIMESTAMP)
            WHEN regexp_full_match(award_month, '\d\d?/\d\d?/\d{4}')
                 AND award_month NOT LIKE '%0000' THEN try_strptime(award_month, '%m/%d/%Y') END AS month_at,
       CASE WHEN regexp_full_match(award_week, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND award_week NOT LIKE '0000%' THEN TRY_CAST(award_week AS TIMESTAMP)
            WHEN regexp_full_match(award_week, '\d\d?/\d\d?/\d{4}')
                 AND award_week NOT LIKE '%0000' THEN try_strptime(award_week, '%m/%d/%Y') END AS week_at
FROM raw_awards

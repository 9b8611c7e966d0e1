-- Every entry of every good call, with its cells found by header name.
-- uses: parsed_calls
WITH cells AS (
    SELECT response_id, player_id, requested_at, entry_no,
           list_reverse(headers) AS names,
           list_reverse(list_resize(json_extract_string(entry, '$[*]'), len(headers))) AS cell
    FROM (SELECT response_id, player_id, requested_at, headers,
                 unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) - 1 AS INT) AS entry_no
          FROM parsed_calls)
)
SELECT response_id, entry_no, player_id, requested_at,
       cell[list_position(names, 'PERSON_ID')] AS person_id,
       cell[list_position(names, 'FIRST_NAME')] AS first_name,
       cell[list_position(names, 'LAST_NAME')] AS last_name,
       cell[list_position(names, 'TEAM')] AS team,
       cell[list_position(names, 'DESCRIPTION')] AS description,
       cell[list_position(names, 'ALL_NBA_TEAM_NUMBER')] AS all_nba_team_number,
       cell[list_position(names, 'SEASON')] AS season,
       cell[list_position(names, 'MONTH')] AS award_month,
       cell[list_position(names, 'WEEK')] AS award_week,
       cell[list_position(names, 'CONFERENCE')] AS conference,
       cell[list_position(names, 'TYPE')] AS award_type,
       cell[list_position(names, 'SUBTYPE1')] AS subtype1,
       cell[list_position(names, 'SUBTYPE2')] AS subtype2,
       cell[list_position(names, 'SUBTYPE3')] AS subtype3,
       coalesce(TRY_CAST(regexp_extract(all_nba_team_number, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS INT), 0)
           AS cleaned_rank
FROM cells

-- uses: parsed_calls
WITH good AS (
    SELECT *, ['PERSON_ID', 'FIRST_NAME', 'LAST_NAME', 'TEAM', 'DESCRIPTION', 'ALL_NBA_TEAM_NUMBER', 'SEASON', 'MONTH',
               'WEEK', 'CONFERENCE', 'TYPE', 'SUBTYPE1', 'SUBTYPE2', 'SUBTYPE3'] AS standard
    FROM parsed_calls WHERE NOT failed
), compared AS (
    SELECT *, [h FOR h IN standard IF h NOT IN headers] AS missing,
           list_sort(list_distinct([h FOR h IN headers IF h NOT IN standard])) AS extra
    FROM good
), written AS (
    SELECT *, [coalesce(array_to_string(
        [if(h = '' OR regexp_matches(h, '[,"]'), '"' || replace(h, '"', '""') || '"', h) FOR h IN listed], ','
    ), '') FOR listed IN [headers, missing, extra]] AS lines
    FROM compared
)
SELECT lines[1] AS layout, count(*) AS calls, min(requested_at) AS first_seen, max(requested_at) AS last_seen,
       lines[2] AS missing_headers, lines[3] AS extra_headers,
       sum(len([e FOR e IN entries IF json_array_length(e) < len(headers)]))::BIGINT AS short_entries,
       sum(len([e FOR e IN entries IF json_array_length(e) > len(headers)]))::BIGINT AS long_entries
FROM written
GROUP BY lines

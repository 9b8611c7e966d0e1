-- Writing CSV and reading it back changes nothing.
SELECT * FROM raw_awards

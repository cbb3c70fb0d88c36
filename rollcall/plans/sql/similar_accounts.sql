WITH
named AS (
    SELECT uuid, country, left(dob_date, 10) AS born,
           string_split(lower(replace(trim(first_name, ' '), 'İ', 'i̇')) || ' '
                        || lower(replace(trim(last_name, ' '), 'İ', 'i̇')), '') AS letters
    FROM accounts
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
      AND trim(dob_date, ' ') <> '' AND trim(country, ' ') <> ''
),
pairs AS (
    SELECT a.uuid AS left_uuid, b.uuid AS right_uuid, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b USING (country, born) WHERE a.uuid < b.uuid
)
-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
SELECT left_uuid, right_uuid,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''))::INT AS distance
FROM pairs WHERE distance <= 2

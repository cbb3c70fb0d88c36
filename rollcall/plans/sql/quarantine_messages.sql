SELECT msg_partition, msg_offset, msg_time, strlen(text) AS n_bytes,
       CASE WHEN text IS NULL THEN 'null_value'
            WHEN trim(text, E' \t\r\n') = '' THEN 'blank'
            WHEN regexp_matches(text, '^[ \t\r\n]*(-?\d|true|false|null)') THEN 'not_object'
            WHEN root IS NULL THEN 'broken_json'
            WHEN json_type(root) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(root, '$.results'), 'NULL') = 'NULL' THEN 'no_results'
            ELSE 'bad_results' END AS reason
FROM topic_envelopes WHERE results IS NULL

WITH
parts AS (
    SELECT document_id, uuid, latitude, longitude, tz_offset,
           list_count([dob_date, registered_date, latitude, longitude, tz_offset]) AS n_given,
           list_transform([dob_date, registered_date], lambda text: CASE WHEN text NOT LIKE '0000%' THEN try_cast(
               regexp_extract(text, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3})Z$', 1) AS TIMESTAMP
           ) END) AS times,
           try_cast(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS north,
           try_cast(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS east,
           regexp_extract(tz_offset, '^([+-]?)(\d\d?):([0-5]\d)$', ['sign', 'hours', 'minutes']) AS zone,
           try_cast(zone['hours'] AS INT) * 60 + try_cast(zone['minutes'] AS INT) AS zone_size
    FROM stored_persons
),
typed AS (
    SELECT document_id, uuid, times[1]::DATE AS birth_date, times[2] AT TIME ZONE 'UTC' AS registered_at,
           if(abs(north) <= 90, north, NULL) AS latitude, if(abs(east) <= 180, east, NULL) AS longitude,
           if(zone_size <= 840, if(zone['sign'] = '-', -zone_size, zone_size), NULL) AS utc_offset_minutes, n_given
    FROM parts
)
SELECT * EXCLUDE (n_given),
       (n_given - list_count([epoch(birth_date), epoch(registered_at), latitude, longitude, utc_offset_minutes]))::INT
           AS n_failed
FROM typed

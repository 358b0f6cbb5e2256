-- uses: csv_fields
SELECT line_id, status, if(status = 'ok', day, NULL) AS t_dat, if(status = 'ok', fields[2], NULL) AS customer_id,
       if(status = 'ok', fields[3], NULL) AS article_id
FROM (SELECT *, CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                      AND fields[1] NOT LIKE '0000%' THEN try_cast(fields[1][:10] AS DATE) END AS day,
             CASE WHEN len(fields) <> 3 THEN 'bad_fields' WHEN day IS NULL THEN 'bad_date'
                  WHEN fields[2] IS NULL OR fields[3] IS NULL THEN 'missing_id' ELSE 'ok' END AS status
      FROM csv_fields WHERE dataset = 'purchases')

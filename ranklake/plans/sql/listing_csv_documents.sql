WITH lines AS (
    SELECT dataset, captured_at, row_number() OVER (PARTITION BY dataset ORDER BY row_index) - 1 AS line_no,
           [coalesce(rank, ''), coalesce(name, ''), coalesce(original_price, 'N/A'), coalesce(sale_price, 'N/A')] AS fields,
           [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', f) FOR f IN fields] AS quoted
    FROM listings JOIN captures USING (dataset, captured_at) WHERE next_at IS NULL
)
SELECT dataset, captured_at, dataset || '.csv' AS file_name, count(*) AS record_count,
       chr(65279) || ',rank,name,original_price,sale_price' || chr(10)
           || string_agg(line_no || ',' || array_to_string(quoted, ',') || chr(10), '' ORDER BY line_no) AS csv_text
FROM lines GROUP BY dataset, captured_at

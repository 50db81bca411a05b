-- The terms that the other statements in this folder build on. Each is run with this clause before it.
WITH
food_keywords AS (
    SELECT unnest(['쌀', '라면', '두유', '우유', '사과', '비엔나', '고기', '참치', '음료', '빵', '과일', '계란', '감자']) AS keyword
),
listings AS (
    SELECT *,
           captured_at::DATE AS day,
           date_trunc('week', captured_at)::DATE AS week_start,
           loaded_at > captured_at + INTERVAL 1 HOUR AS is_late,
           EXISTS (FROM food_keywords WHERE contains(name, keyword)) AS is_food,
           CASE WHEN regexp_full_match(rank, '[0-9]{1,9}') THEN nullif(rank::INTEGER, 0) END AS rank_no,
           CASE WHEN regexp_full_match(replace(original_price, ',', ''), '[0-9]{1,12}')
                THEN nullif(replace(original_price, ',', '')::BIGINT, 0) END AS original_amount,
           CASE WHEN regexp_full_match(replace(sale_price, ',', ''), '[0-9]{1,12}')
                THEN nullif(replace(sale_price, ',', '')::BIGINT, 0) END AS sale_amount
    FROM (SELECT DISTINCT * FROM listing_rows)
),
sightings AS (
    FROM listings WHERE name <> ''
    QUALIFY row_number() OVER (PARTITION BY dataset, captured_at, name ORDER BY row_index) = 1
),
captures AS (
    SELECT *, lag(captured_at) OVER in_order AS previous_at, lead(captured_at) OVER in_order AS next_at,
           row_number() OVER in_order AS capture_no
    FROM (SELECT DISTINCT dataset, captured_at FROM listing_rows)
    WINDOW in_order AS (PARTITION BY dataset ORDER BY captured_at)
),
closings AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY day) AS closing_no
    FROM (SELECT dataset, captured_at::DATE AS day, max(captured_at) AS captured_at FROM listing_rows GROUP BY ALL)
),
closing_sightings AS (
    FROM sightings JOIN closings USING (dataset, day, captured_at)
),
verdicts AS (
    SELECT name, (avg(is_food) > 0.5)::INTEGER AS verdict
    FROM name_labels WHERE name <> '' AND is_food IN (0, 1)
    GROUP BY name HAVING avg(is_food) <> 0.5
),
csv_writes AS (
    SELECT *, lead(written_at) OVER (PARTITION BY folder, file_name ORDER BY written_at, file_id) AS replaced_at
    FROM export_files WHERE regexp_full_match(file_name, '[^./][^/]*\.csv')
),
tree_entries AS (
    SELECT group_name, group_code, (place - 1)::INTEGER AS position, sub.name AS sub_group_name,
           sub.sub_group_code, sub.display_name
    FROM (SELECT group_name, group_code, unnest(sub_groups) AS sub, generate_subscripts(sub_groups, 1) AS place
          FROM category_groups)
),
requests AS (
    SELECT r.*, g.group_code, s.sub_group_code,
           'https://shop.example/best?groupCode=' || g.group_code
               || CASE WHEN s.sub_group_code <> 0 THEN '&subGroupCode=' || s.sub_group_code ELSE '' END AS url,
           regexp_replace('shop_' || g.group_name || coalesce('_' || r.sub_group_name, ''), '[<>:"/\\|?*]', '_', 'g')
               AS dataset
    FROM (SELECT DISTINCT * FROM crawl_requests) r
    LEFT JOIN category_groups g ON g.group_name = r.group_name
    LEFT JOIN (FROM tree_entries QUALIFY position = min(position) OVER (PARTITION BY group_name, sub_group_name)) s
           ON s.group_name = r.group_name AND s.sub_group_name = r.sub_group_name
)

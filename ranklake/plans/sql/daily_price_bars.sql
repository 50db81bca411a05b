WITH bars AS (
    SELECT name, day, first(sale_amount ORDER BY captured_at, sale_amount) AS opening, max(sale_amount) AS high,
           min(sale_amount) AS low, last(sale_amount ORDER BY captured_at, sale_amount) AS closing, count(*) AS n
    FROM listings WHERE name <> '' AND sale_amount IS NOT NULL GROUP BY ALL
),
calendar AS (SELECT name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM bars GROUP BY name)
SELECT c.name, c.day, if(b.day = c.day, opening, closing) AS open_price, if(b.day = c.day, high, closing) AS high_price,
       if(b.day = c.day, low, closing) AS low_price, closing AS close_price, if(b.day = c.day, n, 0) AS observations
FROM calendar c ASOF JOIN bars b ON b.name = c.name AND b.day <= c.day

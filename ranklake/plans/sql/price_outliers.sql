SELECT dataset, captured_at, row_index, name, sale_amount, median_amount, sale_amount / median_amount AS ratio,
       if(sale_amount > median_amount, 'high', 'low') AS direction
FROM listings
JOIN (SELECT name, quantile_disc(sale_amount, 0.5) AS median_amount
      FROM listings WHERE name <> '' GROUP BY name HAVING count(sale_amount) >= 5) USING (name)
WHERE sale_amount >= 3 * median_amount OR 3 * sale_amount <= median_amount

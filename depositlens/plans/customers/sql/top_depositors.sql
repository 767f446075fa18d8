SELECT type_code,
    row_number() OVER (PARTITION BY type_code ORDER BY total_vnd DESC, customer_id)::INT AS rank_no,
    customer_id, total_vnd
FROM ($customer_positions) JOIN typed_customers USING (customer_id)
WHERE total_vnd > 0 QUALIFY rank_no <= 20

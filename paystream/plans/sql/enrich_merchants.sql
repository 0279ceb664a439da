SELECT s.*, d.merchant_name, d.category_code, d.city AS merchant_city, d.country AS merchant_country, d.status AS merchant_status FROM silver s LEFT JOIN directory d ON s.merchant_id = d.merchant_id

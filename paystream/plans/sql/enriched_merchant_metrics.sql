SELECT m.*, d.merchant_name, d.category_code FROM merchant_metrics m LEFT JOIN directory d ON m.merchant_id = d.merchant_id

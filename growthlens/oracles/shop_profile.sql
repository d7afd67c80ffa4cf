-- Type and non-null count of every column of shop_purchases.
SELECT 'user_id' AS column_name, 'string' AS data_type, count(user_id) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases
UNION ALL
SELECT 'product_id' AS column_name, 'string' AS data_type, count(product_id) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases
UNION ALL
SELECT 'category' AS column_name, 'string' AS data_type, count(category) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases
UNION ALL
SELECT 'price' AS column_name, 'double' AS data_type, count(price) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases
UNION ALL
SELECT 'discount_pct' AS column_name, 'int' AS data_type, count(discount_pct) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases
UNION ALL
SELECT 'final_price' AS column_name, 'double' AS data_type, count(final_price) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases
UNION ALL
SELECT 'payment_method' AS column_name, 'string' AS data_type, count(payment_method) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases
UNION ALL
SELECT 'purchase_date' AS column_name, 'string' AS data_type, count(purchase_date) AS non_null, (SELECT count(*) FROM shop_purchases) AS row_count FROM shop_purchases

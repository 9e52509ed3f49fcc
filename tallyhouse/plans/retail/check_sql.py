"""DuckDB reference queries that the tests use to verify the retail jobs."""

DATE_JOINED = r"""
CASE WHEN regexp_full_match(date_joined, '\d{4}/\d\d/\d\d|\d{4}-\d\d-\d\d')
     THEN TRY_CAST(replace(date_joined, '/', '-') AS DATE) END
"""

PURCHASES = rf"""
SELECT order_no, user_id, store_id, date_purchased, product_list, gender,
       regexp_replace(string_split(s.address, ',')[-1], '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS province,
       coalesce(year({DATE_JOINED}) = year(date_purchased), false) AS loyalty
FROM shop_orders JOIN shop_users USING (user_id) JOIN shop_stores s USING (store_id)
"""

SALES_SHARD = f"""
SELECT date_purchased || ' 00:00:00' AS date_purchased, province, store_id, gender, loyalty,
       count(*) AS total_purchases
FROM ({PURCHASES}) WHERE gender <> '' AND province IS NOT NULL AND date_purchased IS NOT NULL GROUP BY ALL
"""

BACKFILLED_SHARDS = """
WITH loaded AS (
    SELECT *, 1 AS load_no FROM shop_orders WHERE date_purchased <> DATE '2000-01-02'
    UNION ALL SELECT DISTINCT *, 2 FROM shop_orders WHERE date_purchased = DATE '2000-01-02'
)
SELECT 'sales_aggregated_' || strftime(date_purchased, '%Y%m%d') AS shard, store_id, gender,
       count(*) AS total_purchases, load_no
FROM loaded JOIN shop_users USING (user_id) JOIN shop_stores s USING (store_id)
WHERE gender <> '' AND s.address IS NOT NULL GROUP BY ALL
"""

FIRST_ORDERS = """
SELECT (row_number() OVER (ORDER BY order_no, user_id, store_id, date_purchased, product_list))::INT
           AS row_no, *
FROM shop_orders QUALIFY row_no <= 3
"""

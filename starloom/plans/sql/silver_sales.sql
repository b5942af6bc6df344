WITH lines AS (
    SELECT *, sls_quantity * abs(sls_price) AS worth,
           list_transform([sls_order_dt, sls_ship_dt, sls_due_dt], lambda n:
               if(regexp_full_match(n::VARCHAR, '[0-9]{8}'), try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)) AS days
    FROM crm_sales_details
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
       if(sls_sales > 0 AND sls_sales = coalesce(worth, sls_sales), sls_sales, worth) AS sls_sales,
       sls_quantity,
       if(sls_price > 0, sls_price, (sls_sales // nullif(sls_quantity, 0))::INTEGER) AS sls_price,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM lines

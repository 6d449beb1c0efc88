-- uses: delivered_records, dim_customer
WITH updates AS (
    SELECT f[1] AS customer_id, f[2], f[3], f[4], f[5], f[6], try_cast(f[7] AS DATE),
           try_cast(f[8] AS DATE), f[9]
    FROM (SELECT *, fields AS f FROM delivered_records)
    WHERE extract_name = 'crm_customers' AND outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT coalesce(
           customer_key,
           (SELECT count(*) FROM crm_customers)
               + row_number() OVER (PARTITION BY customer_key IS NULL ORDER BY customer_id)
       ) AS customer_key,
       merged.*,
       CASE WHEN d.customer_key IS NULL THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM (FROM updates EXCEPT FROM crm_customers))
            THEN 'updated' ELSE 'kept' END AS change
FROM (FROM crm_customers ANTI JOIN updates USING (customer_id) UNION ALL FROM updates) merged
LEFT JOIN dim_customer d USING (customer_id)

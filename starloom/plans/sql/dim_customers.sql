-- uses: customer_rows
SELECT CAST(row_number() OVER (
         ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
                  last_name ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
                  marital_status ASC NULLS FIRST, birth_date ASC NULLS FIRST, create_date ASC NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM customer_rows

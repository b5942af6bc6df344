-- uses: product_rows
SELECT CAST(row_number() OVER (
         ORDER BY product_startdate ASC NULLS FIRST, upper(rtrim(product_number)) ASC NULLS FIRST,
                  product_id ASC NULLS FIRST, product_number ASC NULLS FIRST, product_name ASC NULLS FIRST,
                  category_id ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST,
                  maintenance ASC NULLS FIRST, product_line ASC NULLS FIRST, product_cost ASC NULLS FIRST,
                  product_startdate ASC NULLS FIRST) AS BIGINT) AS product_key,
       *
FROM product_rows

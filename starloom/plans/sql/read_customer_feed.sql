-- uses: judged_cust_info
SELECT source_file, line_no, cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM judged_cust_info WHERE reason IS NULL

SELECT warehouse, product_code, product_category, date, order_demand FROM typed_lines WHERE origin = 'csv'
UNION ALL BY NAME
SELECT line_text AS bad_line FROM csv_records WHERE NOT whole

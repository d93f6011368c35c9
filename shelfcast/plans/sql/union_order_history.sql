SELECT origin, warehouse, product_code, product_category, date, order_demand, received_on FROM all_kept_lines

SELECT warehouse, product_code, product_category, order_date, order_demand, received_on, remark FROM demand_orders

SELECT warehouse, date, daily_demand FROM panel

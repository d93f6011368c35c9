SELECT warehouse, date, daily_demand, 1 AS slice_id, side AS key, cutoff FROM split_panel

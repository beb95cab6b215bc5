SELECT area, slot, flights_60, flights_50, flights_40, flights_30, flights_20, flights_10
FROM lead_counts

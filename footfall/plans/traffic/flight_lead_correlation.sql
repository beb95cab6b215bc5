WITH crowds AS (
    SELECT area, slot, sum(total) AS crowd FROM slots GROUP BY ALL
), pairs AS (
    SELECT area, crowd, name[-2:]::INTEGER AS lead_minutes, coalesce(n, 0) AS n
    FROM (SELECT * FROM crowds LEFT JOIN lead_counts USING (area, slot))
    UNPIVOT INCLUDE NULLS (n FOR name IN (flights_60, flights_50, flights_40, flights_30, flights_20, flights_10))
)
SELECT area, lead_minutes, count(*) AS n_slots, sum(n)::BIGINT AS n_flights,
    CASE WHEN count(DISTINCT crowd) > 1 AND count(DISTINCT n) > 1 THEN corr(crowd, n) END AS correlation
FROM pairs
GROUP BY ALL

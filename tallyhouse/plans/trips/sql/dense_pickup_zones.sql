WITH RECURSIVE dense AS (
    SELECT ix, iy, pickup_count, ix * 199 + iy AS cell
    FROM grid_cells
    WHERE pickup_count > 0
    QUALIFY pickup_count >= 2 * avg(pickup_count) OVER ()
),
touching AS (
    SELECT one.cell, other.cell AS neighbour
    FROM dense AS one
    JOIN dense AS other
        ON other.ix BETWEEN one.ix - 1 AND one.ix + 1 AND other.iy BETWEEN one.iy - 1 AND one.iy + 1
),
-- A zone's least cell has no lesser neighbour, so only such cells need to spread their number.
reach(cell, origin) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reach JOIN touching USING (cell) WHERE origin < neighbour
)
SELECT ix, iy, pickup_count, zone_id,
    (sum(pickup_count) OVER (PARTITION BY zone_id))::BIGINT AS zone_pickups
FROM dense
JOIN (SELECT cell, min(origin) AS zone_id FROM reach GROUP BY ALL) USING (cell)

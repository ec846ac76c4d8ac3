-- Delivery 1, then later deliveries upserted by ID: per ID the winner of the last delivery holding it.
WITH inc AS (
    SELECT * FROM person_loads WHERE load_id >= 2 AND ID IS NOT NULL
), last_load AS (
    SELECT ID, max(load_id) AS last_id FROM inc GROUP BY ID
), ranked AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.ID ORDER BY i.updated_at DESC, i.Name DESC NULLS LAST,
           i.Age DESC NULLS LAST, i.City DESC NULLS LAST, i.Occupation DESC NULLS LAST) AS rn
    FROM inc i JOIN last_load l ON i.ID = l.ID AND i.load_id = l.last_id
)
SELECT ID, Name, Age, City, Occupation FROM ranked WHERE rn = 1
UNION ALL
SELECT ID, Name, Age, City, Occupation FROM person_loads
WHERE load_id = 1 AND ID NOT IN (SELECT ID FROM inc)

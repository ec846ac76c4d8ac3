-- One row per version of a person: a load's winning record opens one if its values differ from the load before.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ID, load_id ORDER BY updated_at DESC, Name DESC NULLS LAST,
           Age DESC NULLS LAST, City DESC NULLS LAST, Occupation DESC NULLS LAST) AS rn
    FROM person_loads
), winners AS (
    SELECT *, lag(load_id) OVER w AS before, lag(Name) OVER w AS n, lag(Age) OVER w AS a, lag(City) OVER w AS c,
           lag(Occupation) OVER w AS o
    FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY ID ORDER BY load_id)
), opened AS (
    SELECT * FROM winners
    WHERE before IS NULL OR Name IS DISTINCT FROM n OR Age IS DISTINCT FROM a OR City IS DISTINCT FROM c
       OR Occupation IS DISTINCT FROM o
)
SELECT ID, CAST(row_number() OVER v AS INTEGER) AS version, Name, Age, City, Occupation, load_id AS from_load,
       lead(load_id) OVER v AS to_load
FROM opened WINDOW v AS (PARTITION BY ID ORDER BY load_id)

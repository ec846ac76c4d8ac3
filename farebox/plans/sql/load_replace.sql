-- The person records of delivery 1.
SELECT ID, Name, Age, City, Occupation FROM person_loads WHERE load_id = 1

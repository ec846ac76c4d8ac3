-- Every delivered person record, once per delivery.
SELECT ID, Name, Age, City, Occupation FROM person_loads

SELECT person.* FROM stored_persons
UNION ALL (SELECT person.* FROM archive_persons EXCEPT SELECT person.* FROM stored_persons)

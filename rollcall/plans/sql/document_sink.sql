SELECT person.* FROM topic_persons

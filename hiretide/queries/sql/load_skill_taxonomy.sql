SELECT * FROM skills

SELECT * FROM (VALUES ('JOIN', 'JOIN'), ('REGISTER', 'JOIN'), ('AUTH', 'LINK'), ('ADD AUTH', 'LINK'))
    AS journey(auth_type, add_journey)

"""Jobs that keep tables up to date while rows stream in."""

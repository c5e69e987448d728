"""Native column expressions (no Python UDFs). Arguments are column names or SQL expressions."""

"""Writers for the tables and documents the jobs produce."""

"""Reading input tables and vendor files, and writing results safely to shared storage."""

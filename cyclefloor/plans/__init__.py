"""End-to-end jobs. Each job function takes the Spark session and the folder holding the raw tables."""

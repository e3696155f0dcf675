"""End-to-end jobs.  Each takes a Spark session and a landing folder (the
folder holding the feeds and the repository catalog) and returns a
DataFrame; jobs that publish a table write it first and return it as
stored."""

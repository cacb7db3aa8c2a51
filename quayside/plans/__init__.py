"""End-to-end jobs and reports. Each public job is a function of a session
and the folder holding a landing area's tables, and returns a DataFrame."""

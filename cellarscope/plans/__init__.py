"""The batch jobs and reports. Each takes a session and a source, and returns a DataFrame."""

"""Jobs, each taking the session and the folder holding the tables and returning a DataFrame."""

"""Jobs that take a session and a tables folder and return a DataFrame."""

"""Whole queries and jobs.  Each query function takes a session and the
folder that holds the input tables and returns a DataFrame."""

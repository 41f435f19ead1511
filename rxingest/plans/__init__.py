"""The dispensing profile and the jobs and queries built on it."""

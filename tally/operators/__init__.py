"""Data operators: functions from DataFrame to DataFrame."""

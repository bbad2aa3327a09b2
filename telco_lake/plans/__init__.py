"""Models and reports: functions from DataFrames to a DataFrame, with no I/O."""

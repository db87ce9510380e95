"""Operators: functions from DataFrames to DataFrames, one concern per module."""

"""Analytics on the monitor's data beyond the three reports.

Each function takes decoded ``polls``, log ``readings`` or a raw table and returns a DataFrame.
Inputs may contain duplicate rows.
"""

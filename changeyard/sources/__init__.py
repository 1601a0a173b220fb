"""Inputs and outputs: change feeds, raw capture records, topics and JDBC tables."""

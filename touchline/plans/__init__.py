"""Scheduled ticks composed from operators, snapshot publishing and the SQL catalog."""

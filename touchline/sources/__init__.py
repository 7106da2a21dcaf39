"""Typed scans of the contest store and parsers for landed feed payloads."""

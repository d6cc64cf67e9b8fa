"""Sinks for publishing results. A failed write raises, and readers still see the previous result."""

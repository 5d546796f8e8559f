"""Readers: stored tables, landed messages, staging lines, position log, training sets."""

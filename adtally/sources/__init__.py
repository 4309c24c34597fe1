"""Readers and writers of the adtally tables and event topics."""

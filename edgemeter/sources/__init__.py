"""Readers and writers for the metering inputs and outputs."""

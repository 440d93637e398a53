"""Readers and writers for click logs, text deliveries, stored tables and submissions."""

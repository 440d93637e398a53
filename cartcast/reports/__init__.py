"""Exploratory reports on the click logs, implemented as DataFrame transformations."""

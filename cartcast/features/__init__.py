"""Feature engineering for raw clicks: cleaning, counts, rate lookups and encoding."""

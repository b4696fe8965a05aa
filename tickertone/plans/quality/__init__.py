"""Quality checks on the feeds and Gold for invalid, missing, duplicate, late or anomalous data."""

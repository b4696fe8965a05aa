"""Price-only reports: asset catalog, price history and market-wide metrics."""

"""Column expressions and small helpers: conversions, JSON decoding, ranking, chunked per-key scans."""

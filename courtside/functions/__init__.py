"""Row-level expressions for numbers, ratios, text, dates and JSON. None of them triggers a shuffle."""

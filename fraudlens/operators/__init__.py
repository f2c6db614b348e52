"""DataFrame to DataFrame transformations: records, counts, reports, cards, sketches, history, change logs, lateness and models."""
